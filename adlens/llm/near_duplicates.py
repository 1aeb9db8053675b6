"""Groups of near-duplicate documents from bottom-k sketches of their word shingles.

One hash function orders the shingles of all documents, and a document's sketch
is its smallest values. Inverted lists hold every run of three neighbouring
sketch values: sets whose smallest values mostly agree share such a run. Each
document is compared with the most central document of its lists, which joins even
a huge group of copies by one comparison per document. Pairs that are still in
different groups are then compared if they share one of their rarest sketch values.
Where very many sets share one, as in a large family of edited copies, they are first
compared with a central set, and only those that differ from it alike meet each other.
Comparisons look full shingle sets up in shared files: the smallest values of the
union estimate the similarity, and whole sets confirm it. Pairs are compared where
they meet and never stored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.names import free_name
from adlens.llm.arrays import joined, mapped_array, release_arrays, save_array, shard_of
from adlens.llm.text import blocks, hashed_words, mix
from adlens.operators.components import component_edges
from adlens.operators.joins import split_join
from adlens.session import read_table, scratch_path

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
SKETCH = 64
LISTED = 32
LONG_LIST = 100
USES_PER_PART = 500
UNION_SKETCH = 256
VALUES_HELD = 4_000_000
VALUES_SENT = 1_000_000
# Of a union's 256 smallest values, a similarity of 0.8 shows less than 0.65 about once in a billion pairs.
_ESTIMATE_SLACK = 0.15


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's word shingles; fewer words than ``width`` make one shingle."""
    hashes, bounds = hashed_words(data, offsets)
    rolled = np.zeros(len(hashes), np.uint64)
    # Each position weighs its word by an odd factor of its own, so word order counts.
    factors = np.random.default_rng(11).integers(1, 1 << 63, width, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for i, factor in enumerate(factors[: len(hashes)]):
        rolled[: len(hashes) - i] += hashes[i:] * factor
    rolled = mix(rolled)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= width:
            yield np.unique(rolled[a : b - width + 1])
        elif b > a:
            yield mix((hashes[a:b] * factors[: b - a]).sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a))
        else:
            yield np.zeros(0, np.uint64)


def _runs(values: np.ndarray, size: int) -> np.ndarray:
    """Keys of neighbouring sketch values.

    Runs of three reach every similar pair of small sets by counting: a fifth of
    differing values leaves three in a row, except for four out of five values.
    """
    v = values[:LISTED]
    width = min(len(v), 2 if size <= SHINGLE_WORDS else 3)
    if not width:
        return np.zeros(0, np.int64)
    keys = np.full(len(v) - width + 1, width, np.uint64)
    for i in range(width):
        keys = mix(keys * np.uint64(31) + v[i : len(v) - width + 1 + i])
    if len(v) == 1 or 3 <= size <= SHINGLE_WORDS + 1:
        keys = np.concatenate([keys, mix(v)])
    return np.unique(keys).view(np.int64)


def sketches(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """(row_key, doc_id, n_shingles, set_id, sketch) of each row of docs (doc_id, text).

    Rows with equal shingle sets share set_id; it is null for a text without words.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches):
            sizes, ids, values = [], [], []
            for s in shingle_sets(data, offsets, width):
                sizes.append(len(s))
                whole = int((mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64) + np.uint64(len(s))).view(np.int64)) if len(s) else None
                ids.append(whole)
                values.append(s[:SKETCH].tobytes())
            yield pa.RecordBatch.from_arrays(
                [rows.column("row_key"), rows.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(values, pa.binary())],
                ["row_key", "doc_id", "n_shingles", "set_id", "sketch"],
            )

    keyed = docs.select(row_key().alias("row_key"), F.col("doc_id").cast("long"), "text")
    return keyed.mapInArrow(sketch, "row_key long, doc_id long, n_shingles long, set_id long, sketch binary")


def row_key():
    """Tells rows of (doc_id, text) apart; only repeats of a whole row share one."""
    return F.xxhash64("doc_id", "text")


def _inverted_lists(sets: DataFrame) -> DataFrame:
    """(run, set_id, n): every run of neighbouring sketch values and the sets that hold it."""

    def invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("n").to_pylist()
            runs = [_runs(np.frombuffer(s, np.uint64), n) for s, n in zip(batch.column("sketch").to_pylist(), sizes)]
            counts = [len(r) for r in runs]
            ids = batch.column("set_id").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([np.zeros(0, np.int64), *runs])), pa.array(np.repeat(ids, counts)), pa.array(np.repeat(sizes, counts).astype(np.int64))],
                ["run", "set_id", "n"],
            )

    return sets.select("set_id", "n", "sketch").mapInArrow(invert, "run long, set_id long, n long")


def _close_sizes(a: str, b: str):
    return 100 * F.least(a, b) >= SIMILARITY_PERCENT * F.greatest(a, b)


def _first_pairs(lists: DataFrame) -> DataFrame:
    """(a, b): each set with the most central set of the lists that it is in.

    A set is central if many others share its runs. Copies that were edited in
    different places resemble their original more than each other; the original
    shares the most, so all of them meet it.
    """
    lengths = lists.groupBy(F.col("run").alias("listed_run")).agg(F.count(F.lit(1)).alias("listed")).where("listed > 1")
    shared = _stored(split_join(lists, lengths, "run", "listed_run").select("run", "set_id", "n", "listed"), "shared-runs")
    weights = shared.groupBy(F.col("set_id").alias("weighed")).agg(F.sum("listed").alias("weight"))
    weighed = split_join(shared, weights, "set_id", "weighed").select("run", "set_id", "n", "weight")
    heads = weighed.groupBy(F.col("run").alias("head_run")).agg(F.max(F.struct("weight", "set_id", "n")).alias("head"))
    met = split_join(weighed, heads, "run", "head_run").where(
        (F.col("set_id") != F.col("head.set_id")) & _close_sizes("n", "head.n")
    )
    counted = met.groupBy("set_id", F.col("head.set_id").alias("b")).agg(F.count(F.lit(1)).alias("runs"))
    return counted.groupBy(F.col("set_id").alias("a")).agg(F.max(F.struct("runs", "b")).getField("b").alias("b"))


def _retained_values(sets: DataFrame) -> DataFrame:
    """(value, set_id, n): the LISTED smallest sketch values of each set."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [np.frombuffer(s, np.int64)[:LISTED] for s in batch.column("sketch").to_pylist()]
            counts = [len(v) for v in values]
            others = [pa.array(np.repeat(batch.column(c).to_numpy(zero_copy_only=False), counts)) for c in ("set_id", "n")]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *values])), *others], ["value", "set_id", "n"])

    return sets.select("set_id", "n", "sketch").mapInArrow(spread, "value long, set_id long, n long")


def _rarest_values(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """(set_id, n, group_id, listed): the rarest retained values of each set, with their numbers of uses.

    At most a fifth of a set's values can be missing from a similar set, so the
    two share one of the rarest few. Values that only one group has come first and
    are not listed: texts that share a common passage but have much of their own
    never meet.
    """
    values = split_join(_retained_values(sets), groups, "set_id", "member", "left").select(
        "value", "set_id", "n", F.coalesce("group_id", "set_id").alias("group_id")
    )
    uses = values.groupBy(F.col("value").alias("used")).agg(
        F.when(F.min("group_id") == F.max("group_id"), F.lit(0)).otherwise(F.count(F.lit(1))).alias("uses")
    )
    # A similar set can be larger by a quarter; where that exceeds LISTED, it may not retain all that the two share.
    retained_whole = 100 * F.col("n") < SIMILARITY_PERCENT * (LISTED + 1)
    may_differ = F.when(retained_whole, F.floor(F.col("n") * (100 - SIMILARITY_PERCENT) / 100)).otherwise(LISTED // 2)
    rarest = F.slice("values", F.lit(1), may_differ.cast("int") + 1)
    return (
        split_join(values, uses, "value", "used")
        .groupBy("set_id", "n", "group_id")
        .agg(F.array_sort(F.collect_list(F.struct("uses", "value"))).alias("values"))
        .select("set_id", "n", "group_id", F.filter(rarest, lambda v: v.uses > 0).alias("listed"))
        .where(F.size("listed") > 0)
    )


def _listed_values(rarest: DataFrame, long: bool) -> DataFrame:
    """(set_id, n, group_id, values, at, uses) of each value that several sets list; ``long``: more than LONG_LIST."""
    one = rarest.select("set_id", "n", "group_id", F.col("listed.value").alias("values"), F.explode("listed.value").alias("at"))
    lengths = one.groupBy(F.col("at").alias("counted")).agg(F.count(F.lit(1)).alias("uses"))
    wanted = lengths.where(F.col("uses") > LONG_LIST if long else F.col("uses").between(2, LONG_LIST))
    return split_join(one, wanted, "at", "counted").drop("counted")


def _meetings(left: DataFrame, right: DataFrame, condition) -> DataFrame:
    """(a, b): pairs of sets of ``left`` and ``right`` (set_id, values, at, uses) that list the same value.

    A pair meets once, at the smallest common one of ``values``; where these are only a part
    of what a set lists and have none in common, it meets at each value that both list. ``condition`` names columns of the left
    side with _a and of the right with _b. The list of a frequent value is cut into parts
    of USES_PER_PART sets, and each part meets the whole list in a task of its own.
    """
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = F.ceil(F.col("uses") / USES_PER_PART).cast("int")

    def side(df: DataFrame, name: str, part) -> DataFrame:
        own = df.select(*[F.col(c).alias(f"{c}_{name}") for c in df.columns], part.alias(f"part_{name}"))
        return own.repartition(tasks, f"at_{name}", f"part_{name}")

    a = side(left, "a", F.pmod(F.xxhash64("set_id"), parts).cast("int"))
    b = side(right, "b", F.explode(F.sequence(F.lit(0), parts - 1)))
    once = F.coalesce(F.array_min(F.array_intersect("values_a", "values_b")) == F.col("at_a"), F.lit(True))
    met = a.join(b, (F.col("at_a") == F.col("at_b")) & (F.col("part_a") == F.col("part_b"))).where(condition & _close_sizes("n_a", "n_b") & once)
    return met.select(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b"))


def _pairs_between_groups(rarest: DataFrame) -> DataFrame:
    """(a, b): pairs of close sizes in different groups so far that share a value that few sets list, each pair once."""
    few = _stored(_listed_values(rarest, long=False), "short-lists")
    return _meetings(few, few, F.col("group_id_a") < F.col("group_id_b"))


def _with_centres(listed: DataFrame, first: DataFrame) -> DataFrame:
    """(set_id, n, group_id, centre): each set with the centre of every list that it is in.

    The centre is the set that most sets of the list were first compared with.
    """
    nearest = split_join(listed.select("at", "set_id"), first, "set_id", "a", "left").select("at", F.coalesce("b", "set_id").alias("centre"))
    counted = nearest.groupBy("at", "centre").agg(F.count(F.lit(1)).alias("sets"))
    centres = counted.groupBy(F.col("at").alias("centred")).agg(F.max(F.struct("sets", "centre")).getField("centre").alias("centre"))
    return split_join(listed, centres, "at", "centred").select("set_id", "n", "group_id", "centre").distinct()


def _differences(centred: DataFrame, folder: str) -> DataFrame:
    """``centred`` with centre_n, the size of the centre, and keys: the shingles that only one of set and centre has.

    A key is a hash of shingle and centre.
    """
    shards = int(centred.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _with_full_sets(batches, folder, shards, "set_id", "centre"):
            first, sizes, keys, held = 0, [], [], 0

            def sent() -> pa.RecordBatch:
                rows = batch.slice(first, len(keys))
                ends = pa.array(np.cumsum([0, *map(len, keys)]), pa.int32())
                lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(keys).view(np.int64)))
                return pa.RecordBatch.from_arrays([*rows.columns, pa.array(sizes, pa.int64()), lists], [*rows.schema.names, "centre_n", "keys"])

            centres = mix(batch.column("centre").to_numpy(zero_copy_only=False).view(np.uint64))
            for (x, y), centre in zip(sets, centres):
                sizes.append(len(y))
                keys.append(mix(np.setxor1d(x, y, True) ^ centre))
                held += len(keys[-1])
                if held > VALUES_SENT:
                    yield sent()
                    first, sizes, keys, held = first + len(keys), [], [], 0
            if keys:
                yield sent()

    return centred.mapInArrow(differ, "set_id long, n long, group_id long, centre long, centre_n long, keys array<long>")


def _recentred(differences: DataFrame) -> DataFrame:
    """(set_id, n, group_id, centre) with the centre that differs least from all sets of the former one together.

    Small sketches do not tell the original of a family from copies that were edited
    elsewhere. Taking a set for the centre changes each sum of differences by a count for
    every shingle in which the two differ: sets without that difference gain one, the others lose one.
    """
    each = differences.select("set_id", "centre", F.explode("keys").alias("key"))
    uses = each.groupBy(F.col("key").alias("used")).agg(F.count(F.lit(1)).alias("uses"))
    sums = split_join(each, uses, "key", "used").groupBy("set_id", "centre").agg(F.sum("uses").alias("uses"), F.count(F.lit(1)).alias("differs"))
    members = differences.groupBy(F.col("centre").alias("of")).agg(F.count(F.lit(1)).alias("sets"))
    gains = split_join(sums, members, "centre", "of").select("centre", "set_id", (2 * F.col("uses") - F.col("differs") * F.col("sets")).alias("gain"))
    best = gains.where("gain > 0").groupBy(F.col("centre").alias("former")).agg(F.max(F.struct("gain", "set_id")).getField("set_id").alias("better"))
    return split_join(differences.drop("keys", "centre_n"), best, "centre", "former", "left").select(
        "set_id", "n", "group_id", F.coalesce("better", "centre").alias("centre")
    )


def _pairs_apart(differences: DataFrame) -> DataFrame:
    """(a, b): pairs of sets with the same centre that may be similar, unless both are similar to the centre.

    Two sets differ from each other by what only one of them differs in from the
    centre. Similar sets differ in little, so if one of them is not similar to the centre, they
    must share differences from it: ``needed`` or more. Each set lists its rarest ones, as many
    as it takes to share one of them. Differences that no other set has count, but are not listed.
    """
    ratio = (100 - SIMILARITY_PERCENT) / (100 + SIMILARITY_PERCENT)  # of both sizes: how much similar sets differ at most
    largest = 1 + 100 / SIMILARITY_PERCENT  # both sizes together, as a multiple of one
    needed = lambda x: F.greatest(F.lit(1), F.ceil(x - 1e-6)).cast("int")
    each = differences.select("set_id", "n", "group_id", "centre", "centre_n", F.size("keys").alias("differs"), F.explode("keys").alias("key"))
    uses = each.groupBy(F.col("key").alias("used")).agg(F.count(F.lit(1)).alias("uses")).where("uses > 1")
    ranked = (
        split_join(each, uses, "key", "used")
        .groupBy("set_id", "n", "group_id", "centre", "centre_n", "differs")
        .agg(F.array_sort(F.collect_list(F.struct("uses", "key"))).alias("shared"))
        .withColumn("apart", ~_similar_to_centre("differs"))
    )
    ranked = _stored(ranked, "shared-differences")
    from_any = needed((F.col("differs") + ratio * (F.col("centre_n") - F.col("n"))) / 2)
    # Of two sets that are both apart, the one that differs less from the centre is on the left.
    from_farther = F.when(F.col("apart"), needed(F.col("differs") - ratio * largest * F.col("n") / 2)).otherwise(1)

    def listing(df: DataFrame, least) -> DataFrame:
        rarest = df.where(F.size("shared") >= least).withColumn("listed", F.slice("shared", F.lit(1), F.size("shared") - least + 1))
        distance = F.when(F.col("apart"), F.col("differs")).otherwise(-1).alias("distance")
        return rarest.select(
            "set_id", "n", "group_id", "differs", distance, F.size("shared").alias("shares"), F.slice("listed.key", 1, LISTED).alias("values"), F.explode("listed").alias("v")
        ).select("*", F.col("v.key").alias("at"), F.col("v.uses").alias("uses")).drop("v")

    left = listing(ranked, F.greatest(from_any, from_farther))
    right = listing(ranked.where("apart"), needed(F.col("differs") - ratio * largest * F.col("n")))
    enough = 2 * F.least("shares_a", "shares_b") >= F.col("differs_a") + F.col("differs_b") - ratio * (F.col("n_a") + F.col("n_b")) - 1e-6
    ordered = F.struct("distance_a", "set_id_a") < F.struct("distance_b", "set_id_b")
    pairs = _meetings(left, right, (F.col("group_id_a") != F.col("group_id_b")) & ordered & enough)
    return pairs.repartition(int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "a", "b").distinct()


def _similar_to_centre(differs: str):
    return (100 + SIMILARITY_PERCENT) * F.col(differs) <= (100 - SIMILARITY_PERCENT) * (F.col("n") + F.col("centre_n"))


def _links_between_groups(rarest: DataFrame, first: DataFrame, sets: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """(a, b): links that join the groups so far, found among sets that share a listed value."""
    centred = _stored(_with_centres(_listed_values(rarest, long=True), first), "sets-with-centres")
    wanted = rarest.select(F.col("set_id").alias("wanted")).unionByName(centred.select(F.col("centre").alias("wanted")).distinct())
    folder = _save_full_sets(wanted, sets, docs, width)
    links = _stored(_confirmed(_pairs_between_groups(rarest), folder), "links-between-groups")
    if centred.isEmpty():
        return links
    centred = _recentred(_stored(_differences(centred, folder), "first-differences")).distinct()
    differences = _stored(_differences(centred, folder), "differences")
    to_centres = differences.withColumn("differs", F.size("keys")).where(_similar_to_centre("differs") & (F.col("set_id") != F.col("centre")))
    apart = _stored(_confirmed(_pairs_apart(differences), folder), "links-apart")
    return links.unionByName(apart).unionByName(to_centres.select(F.col("set_id").alias("a"), F.col("centre").alias("b")))


def _save_full_sets(wanted: DataFrame, sets: DataFrame, docs: DataFrame, width: int) -> str:
    """Write the whole shingle sets of the ids in ``wanted`` (wanted) where every task can look them up."""
    spark = docs.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = scratch_path(spark, "full-sets")
    rows = split_join(sets.select("set_id", "any_row"), wanted, "set_id", "wanted", "left_semi")
    texts = split_join(docs.select(row_key().alias("row_key"), "text"), rows, "row_key", "any_row").select("set_id", "text")

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches):
            ids = rows.column("set_id")
            shard = shard_of(ids.to_numpy(zero_copy_only=False).view(np.uint64), shards).astype(np.int32)
            shingles = pa.array([s.tobytes() for s in shingle_sets(data, offsets, width)], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(shard), ids, shingles], ["shard", "set_id", "shingles"])

    def save(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        ids = table.column("set_id").to_numpy().view(np.uint64)
        order = np.argsort(ids, kind="stable")
        table = table.take(pa.array(order))
        sizes = pc.binary_length(table.column("shingles")).to_numpy() // 8
        save_array(folder, f"ids-{shard}", np.stack([ids[order], np.cumsum(sizes).astype(np.uint64)], axis=1))
        save_array(folder, f"shingles-{shard}", joined(table, "shingles", "<u8"))
        return pa.table({"n": pa.array([len(ids)], pa.int64())})

    sent = texts.mapInArrow(send, "shard int, set_id long, shingles binary")
    sent.groupBy("shard").applyInArrow(save, "n long").agg(F.sum("n")).collect()
    return folder


def _full_set(folder: str, shards: int, set_id: int) -> np.ndarray:
    key = np.array([set_id], np.int64).view(np.uint64)
    shard = int(shard_of(key, shards)[0])
    index = mapped_array(folder, f"ids-{shard}")
    at = int(np.searchsorted(index[:, 0], key[0]))
    assert index[at, 0] == key[0], "every set of a pair has been written"
    return np.array(mapped_array(folder, f"shingles-{shard}")[int(index[at - 1, 1]) if at else 0 : int(index[at, 1])])


def alike(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether two sorted shingle sets have SIMILARITY_PERCENT of their union in common.

    The smallest values of the union estimate it first and rule most pairs out.
    """
    if min(len(x), len(y)) > 2 * UNION_SKETCH:
        last = min(x[UNION_SKETCH - 1], y[UNION_SKETCH - 1])
        a, b = x[: np.searchsorted(x[:UNION_SKETCH], last, "right")], y[: np.searchsorted(y[:UNION_SKETCH], last, "right")]
        common = len(np.intersect1d(a, b, True))
        if common < (SIMILARITY_PERCENT / 100 - _ESTIMATE_SLACK) * (len(a) + len(b) - common):
            return False
    common = len(np.intersect1d(x, y, True))
    return 100 * common >= SIMILARITY_PERCENT * (len(x) + len(y) - common)


def _with_full_sets(
    batches: Iterator[pa.RecordBatch], folder: str, shards: int, a: str, b: str
) -> Iterator[tuple[pa.RecordBatch, Iterator[tuple[np.ndarray, np.ndarray]]]]:
    """Each batch with its rows' pairs of full sets, looked up in ``folder`` by the ids in columns ``a`` and ``b``."""
    held: dict[int, np.ndarray] = {}

    def pairs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        values = sum(map(len, held.values()))
        for pair in zip(batch.column(a).to_pylist(), batch.column(b).to_pylist()):
            if values > VALUES_HELD:
                held.clear()
                values = 0
            for i in pair:
                if i not in held:
                    held[i] = _full_set(folder, shards, i)
                    values += len(held[i])
            yield held[pair[0]], held[pair[1]]

    for batch in batches:
        yield batch, pairs(batch)
    held.clear()
    release_arrays()


def _confirmed(pairs: DataFrame, folder: str) -> DataFrame:
    """The pairs (a, b) whose full sets, looked up in ``folder``, are similar enough."""
    shards = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _with_full_sets(batches, folder, shards, "a", "b"):
            yield batch.filter(pa.array([alike(x, y) for x, y in sets], pa.bool_()))

    return pairs.mapInArrow(compare, "a long, b long")


def _stored(df: DataFrame, label: str) -> DataFrame:
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(row_key, doc_id, n_shingles, component_id, kept) of each row of docs (doc_id, text).

    Two documents are linked when their sets of ``shingle_words``-word shingles
    have at least 80 % of their union in common. component_id is the smallest
    doc_id that links lead to, and the row with that id is kept. A text that is
    null or has no word is linked with nothing. Rows that share a doc_id are told
    apart by their text; repeats of a whole row get equal results.
    """
    rows = _stored(sketches(docs, shingle_words), "sketches")
    sets = _stored(
        rows.where(F.col("set_id").isNotNull()).groupBy("set_id").agg(
            F.max("n_shingles").alias("n"), F.min("doc_id").alias("lowest"), F.min("row_key").alias("any_row"), F.first("sketch").alias("sketch")
        ),
        "shingle-sets",
    )
    lists = _stored(_inverted_lists(sets), "inverted-lists")
    first = _stored(_first_pairs(lists), "first-pairs")
    in_first = first.select(F.explode(F.array("a", "b")).alias("wanted"))
    links = _stored(_confirmed(first, _save_full_sets(in_first, sets, docs, shingle_words)), "links")
    as_groups = lambda e: component_edges(e, "a", "b").select(F.col("hi").alias("member"), F.col("lo").alias("group_id"))
    groups = as_groups(links)
    rarest = _stored(_rarest_values(sets, groups), "rarest-values")
    more = _links_between_groups(rarest, first, sets, docs, shingle_words)
    if not more.isEmpty():
        groups = as_groups(groups.select(F.col("member").alias("a"), F.col("group_id").alias("b")).unionByName(more))
    grouped = split_join(sets.select("set_id", "lowest"), groups, "set_id", "member", "left").select(
        F.col("set_id").alias("of_set"), "lowest", F.coalesce("group_id", "set_id").alias("group_id")
    )
    lowest = grouped.groupBy(F.col("group_id").alias("of_group")).agg(F.min("lowest").alias("component_id"))
    components = split_join(grouped, lowest, "group_id", "of_group").select("of_set", "component_id")
    component = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return split_join(rows, components, "set_id", "of_set", "left").select(
        "row_key", "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component.eqNullSafe(F.col("doc_id")), F.lit(False)).alias("kept")
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, and one of each repeated row."""
    found = near_duplicates(docs, shingle_words)
    by_key = found.groupBy("row_key").agg(F.first("kept").alias("kept"), F.count(F.lit(1)).alias("rows"))
    marked = _stored(by_key.where("not kept or rows > 1").withColumnRenamed("row_key", "marked_key"), "rows-to-drop")
    key = free_name("_row_key", docs.columns)
    keyed = docs.withColumn(key, row_key())
    single = split_join(keyed, marked, key, "marked_key", "left_anti")
    repeated = split_join(keyed, marked.where("kept"), key, "marked_key", "left_semi").dropDuplicates([key])
    return single.unionByName(repeated).drop(key)


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's near-duplicate group by four-word shingles, and whether it is the one to keep."""
    return near_duplicates(read_table(spark, data_dir, "documents"), 4).drop("row_key")
