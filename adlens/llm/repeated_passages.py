"""Remove passages that an earlier document already contains.

A byte goes if it lies in a string of 50 bytes that also starts in a document with
a smaller doc_id. The smallest hash among a string's 16-byte pieces names the shard
in which all its copies meet. Neighbouring strings mostly have the same smallest
piece, so they travel as one stretch. Most repeat nothing and stay: a first pass over the
smallest 32-byte pieces, which few texts share by chance, tells which. A hash of its bytes settles stretches that
are equal as a whole. Of the others, where a copy begins or ends, strings whose hash
only one document has are left out. The rest is compared byte by byte through a
Burrows-Wheeler transform of the shard: extending its intervals backwards, one byte
more for all of them at a time, finds the common prefixes of neighbouring suffixes in
rising order, up to 50 bytes and no further.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.arrays import joined, mapped_array, release_arrays, runs_of, save_array, shard_of
from adlens.llm.near_duplicates import row_key
from adlens.llm.text import blocks, mix, range_hashes
from adlens.session import read_table, scratch_path

MIN_BYTES = 50
PIECE_BYTES = 16
LONG_PIECE_BYTES = 32
STRETCHES_AT_ONCE = 400_000
PIECES_AT_ONCE = 2_000_000
SENT_AT_ONCE = 1 << 18  # bytes of text; each takes about 50 bytes of memory while its stretches are found
SHARDS_PER_PARTITION = 16  # a shard is sorted in memory, so it is smaller than a partition
LONGEST_STRETCH = 256  # a repeated word or line makes long stretches; in parts they equal each other
_PLACES_AT_ONCE = 1 << 15  # few enough for a processor's cache
_SEPARATOR = 0xFF  # no byte of UTF-8

_PIECES = "part int, pieces binary"
_STRETCHES = "shard int, pieces binary, hashes binary, doc_ids binary, row_keys binary, docs binary, starts binary, lengths binary"
_FOUND = "row_key long, start int, length int, kind int"
_CONTEXTS = "shard int, doc_ids binary, row_keys binary, starts binary, lengths binary, bytes binary"
# A stretch to compare carries the number of its shard on top of _COMPARE.
_REPEAT, _COMPARE = 1, 2


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names = [f.split()[0] for f in schema.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(names)
    types = [pa.int32(), *[pa.binary()] * (len(names) - 1)]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _planes(values: np.ndarray) -> bytes:
    """The first bytes of all values, then the second ones and so on: high bytes are mostly alike and compress well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _from_planes(table: pa.Table, column: str, kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    rows = (np.frombuffer(x.as_py(), np.uint8).reshape(width, -1).T for x in table.column(column))
    return np.frombuffer(b"".join([r.tobytes() for r in rows]), kind)


def _piece_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the PIECE_BYTES bytes from each place on, from the two 64-bit words that they are."""
    out = np.empty(len(data) - PIECE_BYTES + 1, np.uint64)
    words = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,))
    for a in range(0, len(out), _PLACES_AT_ONCE):
        h = out[a : a + _PLACES_AT_ONCE]
        np.multiply(words[a : a + len(h)], np.uint64(0x9E3779B97F4A7C15), out=h)
        h ^= h >> np.uint64(32)
        h += words[a + 8 : a + 8 + len(h)]
        h *= np.uint64(0xD6E8FEB86659FD93)
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
    return out


def stretches(data: np.ndarray, offsets: np.ndarray, piece_bytes: int = PIECE_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(piece, text, start, strings): neighbouring 50-byte strings of a text with the same smallest piece."""
    empty = np.zeros(0, np.int64)
    n = len(data) - MIN_BYTES + 1
    if n <= 0:
        return empty.view(np.uint64), empty, empty, empty
    least = _piece_hashes(data)
    if piece_bytes > PIECE_BYTES:
        more = piece_bytes - PIECE_BYTES
        least = mix(least[:-more] * np.uint64(0x9E3779B97F4A7C15) + least[more:])
    width, wanted = 1, MIN_BYTES - piece_bytes + 1
    while 2 * width <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: n], least[wanted - width : wanted - width + n])
    new = np.ones(n, bool)
    np.not_equal(least[1:], least[:-1], out=new[1:])
    # No string lies in two texts, so stretches also end at the last whole string of a text.
    for edge in (offsets, offsets[1:] - MIN_BYTES + 1):
        new[edge[(edge >= 0) & (edge < n)]] = True
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, n))
    text = np.searchsorted(offsets, first, "right") - 1
    whole = first + MIN_BYTES <= offsets[text + 1]
    first, count = first[whole], count[whole]
    parts = -(-count // LONGEST_STRETCH)
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    first, count = np.repeat(first, parts) + part * LONGEST_STRETCH, np.repeat(count, parts) - part * LONGEST_STRETCH
    count = np.minimum(count, LONGEST_STRETCH)
    text = np.searchsorted(offsets, first, "right") - 1
    return least[first], text, first - offsets[text], count


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), "text").select("doc_id", row_key().alias("row_key"), "text")


def _numbered(pieces: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """(shard, number in it) of each piece."""
    # The smallest of many hashes is nearly always low, so it is spread again before shards, which are ranges, are cut.
    pieces = mix(pieces)
    # Half of each hash tells a shard's pieces apart; two that are taken for one are only compared needlessly.
    return shard_of(pieces, shards), pieces.astype("<u4")


def _save_common_pieces(docs: DataFrame, folder: str, parts: int) -> None:
    """Write the long pieces that occur more than once as sorted arrays, one for each of ``parts`` ranges of hashes."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            part, numbers = _numbered(np.concatenate(held), parts)
            held.clear()
            numbers = np.sort(part << np.uint64(32) | numbers)
            # Two of a kind say as much as many.
            more = np.zeros(len(numbers), bool)
            more[2:] = numbers[2:] == numbers[:-2]
            numbers = numbers[~more]
            part = numbers >> np.uint64(32)
            first, times = runs_of(part)
            return _batch([(int(part[a]), _planes(numbers[a : a + n].astype("<u4"))) for a, n in zip(first.tolist(), times.tolist())], _PIECES)

        for _, data, offsets in blocks(batches, max_bytes=SENT_AT_ONCE):
            held.append(stretches(data, offsets, LONG_PIECE_BYTES)[0])
            if sum(map(len, held)) >= PIECES_AT_ONCE:
                yield flush()
        if held:
            yield flush()

    def save(table: pa.Table) -> pa.Table:
        pieces = np.sort(_from_planes(table, "pieces", "<u4"))
        first, times = runs_of(pieces)
        common = pieces[first[times > 1]]
        save_array(folder, f"pieces-{table.column('part')[0].as_py()}", common)
        return pa.table({"n": pa.array([len(common)], pa.int64())})

    sent = docs.where("doc_id is not null").mapInArrow(send, _PIECES)
    sent.groupBy("part").applyInArrow(save, "n long").agg(F.sum("n")).collect()


def _may_repeat(folder: str, parts: int, long_pieces: np.ndarray, strings: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Whether each stretch has a string whose long piece occurs more than once.

    ``strings`` says how many neighbouring strings have each long piece, ``counts`` how many each stretch has of the same strings.
    """
    part, numbers = _numbered(long_pieces, parts)
    order = np.argsort(part, kind="stable")
    common = np.zeros(len(part), bool)
    for a, n in zip(*(x.tolist() for x in runs_of(part[order]))):
        own = order[a : a + n]
        known = mapped_array(folder, f"pieces-{part[own[0]]}")
        if known is not None and len(known):
            common[own] = known[np.minimum(np.searchsorted(known, numbers[own]), len(known) - 1)] == numbers[own]
    before = np.concatenate([[0], np.cumsum(common)])
    long_ends, ends = np.cumsum(strings), np.cumsum(counts)
    return before[np.searchsorted(long_ends, ends - 1, "right") + 1] > before[np.searchsorted(long_ends, ends - counts, "right")]


def _send_stretches(docs: DataFrame, shards: int, common: str | None = None) -> DataFrame:
    """All stretches, or those that may repeat by the long pieces in the folder ``common``, for the shards of their pieces."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        long_held: list[tuple[np.ndarray, np.ndarray]] = []
        docs_held = 0

        def flush() -> pa.RecordBatch:
            pieces, hashes, docs, starts, counts, ids, keys = map(np.concatenate, zip(*held))
            held.clear()
            if common is not None:
                own = _may_repeat(common, shards // SHARDS_PER_PARTITION, *map(np.concatenate, zip(*long_held)), counts.astype(np.int64))
                long_held.clear()
                pieces, hashes, docs, starts, counts = (x[own] for x in (pieces, hashes, docs, starts, counts))
            shard, pieces = _numbered(pieces, shards)
            order = np.argsort(shard, kind="stable")
            cuts = np.searchsorted(shard[order], np.arange(shards + 1))
            rows = []
            for s, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
                if b > a:
                    own = order[a:b]
                    used, doc = np.unique(docs[own], return_inverse=True)
                    places = doc.astype("<u4"), starts[own], counts[own]
                    rows.append((s, pieces[own].tobytes(), hashes[own].tobytes(), _planes(ids[used]), keys[used].tobytes(), *map(_planes, places)))
            return _batch(rows, _STRETCHES)

        for rows, data, offsets in blocks(batches, max_bytes=SENT_AT_ONCE):
            pieces, text, starts, counts = stretches(data, offsets)
            if common is not None:
                long_held.append(stretches(data, offsets, LONG_PIECE_BYTES)[::3])
            begin = starts + offsets[text]
            hashes = range_hashes(data, begin, begin + counts + MIN_BYTES - 1)
            ids, keys = (rows.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("doc_id", "row_key"))
            held.append([pieces, hashes, (text + docs_held).astype("<u4"), starts.astype("<u4"), counts.astype("<u2"), ids, keys])
            docs_held += len(ids)
            if sum(len(h[0]) for h in held) >= STRETCHES_AT_ONCE:
                yield flush()
                docs_held = 0
        if held:
            yield flush()
        release_arrays()

    return docs.where("doc_id is not null").mapInArrow(send, _STRETCHES)


def _found_rows(keys: np.ndarray, starts: np.ndarray, lengths: np.ndarray, kinds: np.ndarray) -> pa.Table:
    columns = [pa.array(keys.astype(np.int64)), *(pa.array(x.astype(np.int32)) for x in (starts, lengths, kinds))]
    return pa.Table.from_arrays(columns, [f.split()[0] for f in _FOUND.split(", ")])


def _match_stretches(sent: DataFrame) -> DataFrame:
    """Stretches that an earlier document has whole (repeat), and one of each kind that may be shared in part (compare)."""

    def match(table: pa.Table) -> pa.Table:
        pieces, hashes = joined(table, "pieces", "<u4"), joined(table, "hashes", "<u8")
        sizes = [len(x.as_py()) // 8 for x in table.column("doc_ids")]
        base = np.repeat(np.cumsum([0, *sizes[:-1]]), [len(x.as_py()) // 4 for x in table.column("pieces")])
        doc = _from_planes(table, "docs", "<u4") + base
        ids, keys = _from_planes(table, "doc_ids", "<i8")[doc], joined(table, "row_keys", "<i8")[doc]
        starts, counts = _from_planes(table, "starts", "<u4"), _from_planes(table, "lengths", "<u2")
        # Only pieces that occur more than once matter.
        order = np.argsort(pieces)
        first, times = runs_of(pieces[order])
        several = order[np.repeat(times > 1, times)]
        several = several[np.lexsort((ids[several], hashes[several], pieces[several]))]
        p, h, i = pieces[several], hashes[several], ids[several]
        first, times = runs_of(mix(p.astype(np.uint64)) + h)
        earliest = np.repeat(i[first], times)
        repeat = i > earliest
        # What is left of a piece needs a closer look where documents hold it in different stretches.
        kinds = np.zeros(len(several), np.uint8)
        kinds[repeat] = _REPEAT
        kinds[first] = _COMPARE
        groups, members = runs_of(p)
        if len(groups):
            stretch_kinds = np.add.reduceat((kinds == _COMPARE).astype(np.int64), groups)
            low, high = np.minimum.reduceat(i, groups), np.maximum.reduceat(i, groups)
            alone = np.repeat((stretch_kinds < 2) | (low == high), members)
            kinds[alone & (kinds == _COMPARE)] = 0
        # Rows with one doc_id do not repeat each other, but each needs its own comparison.
        same = ~repeat & (kinds == 0) & np.repeat(np.isin(np.arange(len(first)), np.flatnonzero(kinds[first] == _COMPARE)), times) if len(first) else repeat
        kinds[same] = _COMPARE
        some = kinds > 0
        own = several[some]
        marks = kinds[some].astype(np.int64)
        marks[marks == _COMPARE] += table.column("shard")[0].as_py()
        return _found_rows(keys[own], starts[own], counts[own], marks)

    return sent.groupBy("shard").applyInArrow(match, _FOUND)


def _save_found(found: DataFrame, folder: str, parts: int) -> None:
    """Write what was found as arrays sorted by row key, one set of arrays for each of ``parts`` remainders of the key."""

    def save(table: pa.Table) -> pa.Table:
        keys = table.column("row_key").to_numpy()
        order = np.argsort(keys, kind="stable")
        save_array(folder, f"keys-{keys[0] % parts}", keys[order])
        save_array(folder, f"stretches-{keys[0] % parts}", np.stack([table.column(c).to_numpy()[order] for c in ("start", "length", "kind")], axis=1))
        return pa.table({"n": pa.array([len(keys)], pa.int64())})

    found.groupBy(F.pmod("row_key", F.lit(parts)).alias("_part")).applyInArrow(save, "n long").agg(F.sum("n")).collect()


def _found(folder: str, key: int, parts: int) -> np.ndarray:
    """(start, strings, kind) rows of a document."""
    keys = mapped_array(folder, f"keys-{key % parts}")
    if keys is None:
        return np.zeros((0, 3), np.int64)
    a, b = np.searchsorted(keys, key, "left"), np.searchsorted(keys, key, "right")
    return np.asarray(mapped_array(folder, f"stretches-{key % parts}")[a:b], np.int64)


def _send_contexts(docs: DataFrame, folder: str, parts: int) -> DataFrame:
    """The bytes of the stretches to compare, for the shards of their smallest pieces."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches):
            ids, keys, starts, counts, marks, begins = [], [], [], [], [], []
            for i, (doc_id, key) in enumerate(zip(rows.column("doc_id").to_pylist(), rows.column("row_key").to_pylist())):
                found = _found(folder, key, parts)
                found = found[found[:, 2] >= _COMPARE]
                ids.append(np.full(len(found), doc_id if doc_id is not None else 0))
                keys.append(np.full(len(found), key))
                starts.append(found[:, 0])
                counts.append(found[:, 1])
                marks.append(found[:, 2])
                begins.append(found[:, 0] + offsets[i])
            ids, keys, starts, counts, marks, begins = (np.concatenate(x).astype(np.int64) for x in (ids, keys, starts, counts, marks, begins))
            if not len(ids):
                continue
            shard = marks - _COMPARE
            out = []
            for s in np.unique(shard).tolist():
                own = np.flatnonzero(shard == s)
                text = b"".join(data[b : b + c + MIN_BYTES - 1].tobytes() + bytes([_SEPARATOR]) for b, c in zip(begins[own].tolist(), counts[own].tolist()))
                out.append((int(s), *(_planes(x[own]) for x in (ids, keys, starts, counts)), text))
            yield _batch(out, _CONTEXTS)
        release_arrays()

    return docs.where("doc_id is not null").mapInArrow(send, _CONTEXTS)


def suffix_order(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(suffixes in order of their first 64 bytes, place of each suffix), by doubling the compared length."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    key = np.zeros(len(text), np.uint64)
    for i in range(8):
        key = key << np.uint64(8) | padded[i : i + len(text)]
    length = 8
    while True:
        order = np.argsort(key, kind="stable")
        if length >= 64:
            place = np.empty(len(text), np.int32)
            place[order] = np.arange(len(text), dtype=np.int32)
            return order.astype(np.int32), place
        key = key[order]
        new = np.ones(len(text), bool)
        np.not_equal(key[1:], key[:-1], out=new[1:])
        key[order] = np.cumsum(new, dtype=np.uint32)
        del order, new
        after = key[length:].copy()
        key <<= np.uint64(32)
        key[: len(after)] |= after
        length *= 2


def shared_prefixes(text: np.ndarray, length: int = MIN_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """(suffixes in order, whether each begins with ``length`` bytes unlike those of the one before).

    Breadth-first backward extension: after step k, intervals between the marks
    hold the suffixes that share k bytes. A suffix's interval for one byte more
    is where the Burrows-Wheeler transform sends the interval of what follows
    its first byte, so neighbours part as soon as a mark lies between those.
    """
    order, place = suffix_order(text)
    n = len(text)
    following = np.append(place[1:], np.int32(-1))[order]
    first = text[order]
    parted = np.ones(n, bool)
    parted[1:] = first[1:] != first[:-1]
    together = np.flatnonzero(~parted).astype(np.int32)
    for _ in range(length - 1):
        interval = np.cumsum(parted, dtype=np.int32)
        here, before = following[together], following[together - 1]
        apart = (here < 0) | (before < 0) | (interval[here] != interval[before])
        if not len(together):
            break
        parted[together[apart]] = True
        together = together[~apart]
    return order, parted


def maybe_shared(text: np.ndarray, ids: np.ndarray, begins: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(context, begin, strings): neighbouring strings of a context whose hashes another document has too.

    Context i holds the ``counts[i]`` strings that start at ``text[begins[i]]`` and after it.
    """
    context = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(context)) + np.repeat(begins - np.cumsum(counts) + counts, counts)
    hashes = range_hashes(text, at, at + MIN_BYTES)
    order = np.argsort(hashes)
    first, times = runs_of(hashes[order])
    shared = np.zeros(len(order), bool)
    if len(first):
        owner = ids[context[order]]
        shared[order] = np.repeat(np.minimum.reduceat(owner, first) != np.maximum.reduceat(owner, first), times)
    own = np.flatnonzero(shared)
    new = np.ones(len(own), bool)
    new[1:] = (np.diff(own) != 1) | (context[own[1:]] != context[own[:-1]])
    runs = np.flatnonzero(new)
    return context[own[runs]], at[own[runs]], np.diff(np.append(runs, len(own)))


def _compare_contexts(sent: DataFrame) -> DataFrame:
    def compare(table: pa.Table) -> pa.Table:
        text = joined(table, "bytes", "u1")
        ids, keys, starts, counts = (_from_planes(table, c, "<i8") for c in ("doc_ids", "row_keys", "starts", "lengths"))
        begins = np.cumsum(counts + MIN_BYTES) - counts - MIN_BYTES
        kept, at, counts = maybe_shared(text, ids, begins, counts)
        ids, keys, starts = ids[kept], keys[kept], starts[kept] + at - begins[kept]
        sizes = counts + MIN_BYTES
        begins = np.cumsum(sizes) - sizes
        text = text[np.arange(sizes.sum()) + np.repeat(at - begins, sizes)]
        text[begins + sizes - 1] = _SEPARATOR
        order, parted = shared_prefixes(text)
        context = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
        within = np.arange(len(text), dtype=np.int32) - begins.astype(np.int32)[context]
        whole = (within < counts.astype(np.int32)[context])[order]
        group = np.cumsum(parted, dtype=np.int32)[whole]
        suffix = order[whole]
        owner = ids[context[suffix]]
        first, times = runs_of(group)
        if not len(first):
            return _found_rows(keys[:0], starts[:0], counts[:0], counts[:0])
        repeat = np.sort(suffix[owner > np.repeat(np.minimum.reduceat(owner, first), times)])
        # Neighbouring strings go back as one stretch.
        new = np.ones(len(repeat), bool)
        new[1:] = (np.diff(repeat) != 1) | (context[repeat[1:]] != context[repeat[:-1]])
        at = np.flatnonzero(new)
        found = repeat[at]
        return _found_rows(
            keys[context[found]], starts[context[found]] + within[found], np.diff(np.append(at, len(repeat))), np.full(len(at), _REPEAT)
        )

    return sent.groupBy("shard").applyInArrow(compare, _FOUND)


def whole_characters_gone(text: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """``gone`` for each byte of a UTF-8 text, extended to all bytes of any character that loses one."""
    begins = (text & 0xC0) != 0x80
    if begins.all() or not gone.any():
        return gone
    return np.logical_or.reduceat(gone, np.flatnonzero(begins))[np.cumsum(begins) - 1]


def remove_repeats(docs: DataFrame, whole_characters: bool = False) -> DataFrame:
    """(row, text, n_bytes, n_removed, n_spans) of each row of docs (doc_id, text), text without repeats.

    ``row`` holds the other columns of docs. ``text`` is binary, because a cut can
    fall inside a character; with ``whole_characters`` such a character goes whole, and the
    text stays valid UTF-8. Rows that share a doc_id, and rows without one, do
    not repeat each other; a null text is empty.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = SHARDS_PER_PARTITION * parts
    keyed = _keyed(docs)
    piece_folder, stretch_folder, border_folder = (scratch_path(spark, n) for n in ("pieces", "stretches", "borders"))
    _save_common_pieces(keyed, piece_folder, parts)
    _save_found(_match_stretches(_send_stretches(keyed, shards, piece_folder)), stretch_folder, parts)
    _save_found(_compare_contexts(_send_contexts(keyed, stretch_folder, parts)), border_folder, parts)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches):
            texts, removed, spans = [], [], []
            for i, key in enumerate(rows.column("row_key").to_pylist()):
                own = data[offsets[i] : offsets[i + 1]]
                # What was found begins and ends with whole strings of MIN_BYTES.
                found = np.concatenate([_found(f, key, parts) for f in (stretch_folder, border_folder)])
                found = found[found[:, 2] == _REPEAT] if rows.column("doc_id")[i].is_valid else found[:0]
                change = np.zeros(len(own) + 1, np.int64)
                np.add.at(change, found[:, 0], 1)
                np.add.at(change, found[:, 0] + found[:, 1] + MIN_BYTES - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                if whole_characters:
                    gone = whole_characters_gone(own, gone)
                texts.append(own[~gone].tobytes())
                removed.append(int(gone.sum()))
                spans.append(int((gone & ~np.concatenate([[False], gone[:-1]])).sum()) if len(own) else 0)
            columns = [pa.array(texts, pa.binary()), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())]
            yield pa.RecordBatch.from_arrays([rows.column("row"), *columns], ["row", "text", "n_bytes", "n_removed", "n_spans"])
        release_arrays()

    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row")
    rows = docs.select(others, F.col("doc_id").cast("long").alias("doc_id"), "text").select("row", "doc_id", row_key().alias("row_key"), "text")
    schema = rows.select("row").schema.add("text", "binary").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
    return rows.mapInArrow(cut, schema)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a checksum of what stays."""
    found = remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))
