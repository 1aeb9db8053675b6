"""Find documents that contain benchmark passages, also when those were reworded.

Passages are TF-IDF vectors. A distributed randomised singular value
decomposition of the benchmark passages, weighted by corpus statistics, gives the
latent directions in which windows of every document are compared with them. A
passage is a candidate if the window covers half of its vector, whatever else the
window holds. Each candidate is then confirmed by its longest common subsequence of
words and by the passage's most specific words, its answer terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.names import free_name
from adlens.llm.near_duplicates import row_key
from adlens.llm.text import blocks, hashed_words
from adlens.operators.joins import split_join
from adlens.session import read_table, scratch_path

TERM_BUCKETS = 1 << 16
PASSAGE_WORDS = 32
DIRECTIONS = 256
ITEMS_AT_ONCE = 2000
MIN_COVERED = 0.5
MIN_COMMON = 0.6
MIN_ANSWER = 0.5
_EXTRA_DIRECTIONS = 10


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(48)).astype(np.int64)


def _passages(bounds: np.ndarray) -> np.ndarray:
    """The passage number of each word: every text is cut into runs of PASSAGE_WORDS words."""
    sizes = np.diff(bounds)
    within = np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)
    per_text = -(-sizes // PASSAGE_WORDS)
    before = np.cumsum(per_text) - per_text
    return np.repeat(before, sizes) + within // PASSAGE_WORDS


def term_weights(docs: DataFrame) -> np.ndarray:
    """Squared inverse document frequency of each hashed term over all passages of docs (text).

    The square keeps windows that share only everyday words far from a passage.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, passages = np.zeros(TERM_BUCKETS, np.int64), 0
        for _, data, offsets in blocks(batches):
            hashes, bounds = hashed_words(data, offsets)
            if len(hashes):
                passage = _passages(bounds)
                found += np.bincount(np.unique(passage * TERM_BUCKETS + _buckets(hashes)) % TERM_BUCKETS, minlength=TERM_BUCKETS)
                passages += int(passage[-1]) + 1
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(some, -1)), pa.array(np.append(found[some], passages))], ["term", "n"])

    # At most one row per term bucket reaches the driver, however large the corpus is.
    sums = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(TERM_BUCKETS + 1)
    frequency[sums["term"].to_numpy(np.int64)] = sums["n"]
    return (np.log((frequency[-1] + 1) / (frequency[:-1] + 1)) + 0.1) ** 2


def latent_directions(passages: DataFrame, weights: np.ndarray, rank: int = DIRECTIONS) -> tuple[np.ndarray, np.ndarray]:
    """(terms, directions): the sorted word hashes of passages (text) and the leading right
    singular vectors of their TF-IDF matrix, which has one row per passage of length 1.

    Randomised range finder with one power iteration (Halko et al., 2011): tasks
    multiply their own rows, and the driver adds up and orthogonalises matrices
    of one row per distinct word of the passages.
    """

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in blocks(batches):
            hashes = np.unique(hashed_words(data, offsets)[0])
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64))], ["term"])

    terms = np.sort(passages.mapInArrow(distinct, "term long").distinct().toPandas()["term"].to_numpy(np.int64).view(np.uint64))

    def product(right: np.ndarray, gram: bool) -> np.ndarray:
        """A'A right, or (A right)'(A right), of the passage matrix A."""
        shape = (right.shape[1] if gram else len(terms), right.shape[1])

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out = np.zeros(shape, np.float32)
            for _, data, offsets in blocks(batches):
                hashes, bounds = hashed_words(data, offsets)
                for a, b in zip(bounds[:-1], bounds[1:]):
                    words, times = np.unique(hashes[a:b], return_counts=True)
                    at, row = np.searchsorted(terms, words), times * weights[_buckets(words)]
                    row = (row / max(np.linalg.norm(row), 1e-9)).astype(np.float32)
                    sides = row @ right[at]
                    if gram:
                        out += np.outer(sides, sides)
                    else:
                        out[at] += np.outer(row, sides)
            yield pa.RecordBatch.from_arrays([pa.array([out.tobytes()], pa.binary())], ["part"])

        parts = passages.mapInArrow(multiply, "part binary").collect()
        return sum((np.frombuffer(r.part, np.float32).reshape(shape) for r in parts), np.zeros(shape, np.float32))

    width = min(rank + _EXTRA_DIRECTIONS, len(terms))
    start = np.random.default_rng(5).standard_normal((len(terms), width)).astype(np.float32)
    base = np.linalg.qr(product(start, False))[0]
    values, turn = np.linalg.eigh(product(base, True))
    return terms, (base @ turn[:, np.argsort(-values)[:rank]]).astype(np.float32)


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, by one big-integer step per word of ``b``."""
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b.tolist():
        match = row & places.get(word, 0)
        row = ((row + match) | (row - match)) & full
    return len(a) - row.bit_count()


def _most_covered(vectors: np.ndarray, terms: np.ndarray, directions: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The largest part of any of the passages that one use of each term covers."""
    parts = [(directions[i : i + 4096] @ vectors.T).max(axis=1) for i in range(0, len(terms), 4096)]
    return np.maximum(np.concatenate(parts), 0.0) * weights[_buckets(terms)]


@dataclass
class PassageIndex:
    """Benchmark passages in latent space; ``scan`` finds them in texts."""

    ids: list[int]
    words: list[np.ndarray]
    answers: list[np.ndarray]
    vectors: np.ndarray
    terms: np.ndarray
    term_vectors: np.ndarray
    weights: np.ndarray
    scales: np.ndarray
    most: dict[float, np.ndarray]

    @classmethod
    def build(cls, items: list[tuple[int, np.ndarray]], weights: np.ndarray, terms: np.ndarray, directions: np.ndarray) -> PassageIndex:
        vectors, answers = [], []
        for _, words in items:
            distinct, times = np.unique(words, return_counts=True)
            row = times * weights[_buckets(distinct)]
            vector = row @ directions[np.searchsorted(terms, distinct)]
            # Scaled so that the passage covers exactly 1 of itself.
            vectors.append(vector / max(vector @ vector, 1e-9))
            specific = np.argsort(-weights[_buckets(distinct)], kind="stable")[: max(1, len(distinct) // 4)]
            answers.append(distinct[specific])
        ids, words = zip(*items)
        vectors = np.array(vectors, np.float32)
        scales = np.round(np.log2(np.maximum([len(w) for w in words], 4)) * 2) / 2
        most = {s: _most_covered(vectors[scales == s], terms, directions, weights) for s in np.unique(scales).tolist()}
        return cls(list(ids), list(words), answers, vectors, terms, directions, weights, scales, most)

    def scan(self, hashes: np.ndarray, bounds: np.ndarray) -> dict[tuple[int, int], float]:
        """(text number, item number): share of the item's words found in order, for every confirmed item."""
        found: dict[tuple[int, int], float] = {}
        term = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        term[self.terms[term] != hashes] = -1
        weight = self.weights[_buckets(hashes)]
        sizes = np.array([len(w) for w in self.words])
        for scale, most in self.most.items():
            members = np.flatnonzero(self.scales == scale)
            usual = int(round(2**scale))
            stride = max(1, usual // 4)
            # Wherever a passage begins, one window holds all of it.
            width = int(sizes[members].max()) + stride
            lengths = np.diff(bounds)
            windows = np.maximum(-(-(lengths - width) // stride), 0) + (lengths > 0)
            text = np.repeat(np.arange(len(lengths)), windows)
            nth = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
            begin = bounds[text] + nth * stride
            end = np.minimum(begin + width, bounds[text + 1])
            # No passage is covered by more than the sum of what each word covers at most.
            covered = np.concatenate([[0.0], np.cumsum(np.where(term >= 0, most[term], 0.0))])
            can = covered[end] - covered[begin] >= MIN_COVERED
            for t, a, b in zip(text[can].tolist(), begin[can].tolist(), end[can].tolist()):
                own = term[a:b] >= 0
                vector = weight[a:b][own] @ self.term_vectors[term[a:b][own]]
                near = members[self.vectors[members] @ vector >= MIN_COVERED]
                for item in near.tolist():
                    if (t, item) not in found or found[t, item] < 1:
                        words = self.words[item]
                        around = hashes[max(bounds[t], a - usual // 2) : min(bounds[t + 1], b + usual // 2)]
                        common = common_words(words, around) / len(words)
                        if common >= MIN_COMMON and np.isin(self.answers[item], around).mean() >= MIN_ANSWER:
                            found[t, item] = max(common, found.get((t, item), 0.0))
        return found


def _item_words(benchmark: DataFrame) -> Iterator[tuple[list[tuple[int, np.ndarray]], list[str]]]:
    """Benchmark items with their word hashes, and their texts, ITEMS_AT_ONCE or so at a time."""
    rows = benchmark.where(F.col("text").isNotNull() & F.col("item_id").isNotNull()).select("item_id", "text").distinct()
    groups = max(1, -(-rows.count() // ITEMS_AT_ONCE))
    for group in range(groups):
        some = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).collect()
        items, texts = [], []
        for r in sorted(some, key=lambda r: (r.item_id, r.text)):
            data = np.frombuffer(r.text.encode(), np.uint8)
            words = hashed_words(data, np.array([0, len(data)]))[0]
            if len(words):
                items.append((r.item_id, words))
                texts.append(r.text)
        if items:
            yield items, texts


def find_contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """(key, item_id, common): documents (key, text) that hold a benchmark passage (item_id, text).

    common is the share of the passage's words that the document has in the same
    order, at least 0.6. Items without words match nothing, null texts hold
    nothing, and without items or documents there are no rows. The benchmark is
    searched in groups of bounded size, each over all documents.
    """
    spark = docs.sparkSession
    schema = docs.select(key).schema.add("item_id", "long").add("common", "double")
    out = spark.createDataFrame([], schema)
    groups = _item_words(benchmark)
    first = next(groups, None)
    if first is None:
        return out
    weights = term_weights(docs)
    def search(items: list[tuple[int, np.ndarray]], texts: list[str]) -> DataFrame:
        passages = spark.createDataFrame([(t,) for t in texts], "text string").repartition(4)
        index = PassageIndex.build(items, weights, *latent_directions(passages, weights))
        shared = spark.sparkContext.broadcast(index)

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, data, offsets in blocks(batches):
                found = shared.value.scan(*hashed_words(data, offsets))
                texts = pa.array([t for t, _ in found], pa.int64())
                items = pa.array([shared.value.ids[i] for _, i in found], pa.int64())
                yield pa.RecordBatch.from_arrays([rows.column(key).take(texts), items, pa.array(found.values(), pa.float64())], [key, "item_id", "common"])

        return docs.select(key, "text").mapInArrow(scan, schema)

    for items in chain([first], groups):
        out = out.unionByName(search(*items))
    return out.groupBy(key, "item_id").agg(F.max("common").alias("common"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a benchmark passage."""
    key = free_name("_row_key", docs.columns)
    keyed = docs.withColumn(key, row_key())
    path = scratch_path(docs.sparkSession, "contaminated")
    find_contamination(keyed, benchmark, key).select(F.col(key).alias("found_key")).distinct().write.parquet(path)
    found = docs.sparkSession.read.schema("found_key long").parquet(path)
    return split_join(keyed, found, key, "found_key", "left_anti").drop(key)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark passage, with the passage and how much of it."""
    return find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
