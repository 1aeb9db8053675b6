"""Periodic runs: stretches of a text that repeat the same words over and over.

A run is a stretch of words with smallest period q (words q apart are equal)
that no neighbouring word extends. Its last two periods are a square that does
not go on, so the two suffixes that start at the square and at its middle share
exactly q words: they lie in one interval of the suffix array whose common
prefix is q words long, but in different parts of it. For each such interval
the suffixes of the smaller part look up whether the suffix q words before or
after them is in the other part. Each square found is rotated to the left as
far as its period holds, and squares of one run become one row.

A word is a run of characters other than space and the control characters
0x09-0x0D; words compare exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.text import blocks, mix, range_hashes, words

MIN_WORDS = 24
MIN_REPEATS = 3

RUNS = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def least_length(period: int, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> int:
    """Words that a run of this period needs to be reported."""
    return max(min_words, min_repeats * period)


def suffix_array(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(suffixes in order, rank of each suffix); codes are whole numbers from 0."""
    n, step = len(codes), 1
    rank = codes.astype(np.int64)
    while True:
        after = np.zeros(n, np.int64)
        after[: max(0, n - step)] = rank[step:] + 1
        keys = rank * (n + 1) + after
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate([[False], keys[1:] != keys[:-1]]))
        if step >= n or rank[order[-1]] == n - 1:
            return order, rank
        step *= 2


def common_prefixes(codes: np.ndarray, order: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Words that each suffix shares with the one before it in ``order`` (0 for the first)."""
    n, shared = len(codes), 0
    out = [0] * n
    text, before = codes.tolist(), np.concatenate([[-1], order[:-1]])[rank].tolist()
    for i, (j, at) in enumerate(zip(before, rank.tolist())):
        if j < 0:
            shared = 0
            continue
        while i + shared < n and j + shared < n and text[i + shared] == text[j + shared]:
            shared += 1
        out[at] = shared
        shared = max(0, shared - 1)
    return np.array(out, np.int64)


def _parts(lcp: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first, middle, end) of each place where a common prefix of ``depth`` words or more splits an interval.

    The parts are order[first:middle] and order[middle:end], and lcp[middle] is their common prefix.
    """
    first, middle, end = [], [], []
    open_: list[tuple[int, int, int]] = []
    at = np.flatnonzero(lcp >= depth)
    last = -2
    for c, value in zip(at.tolist() + [-1], lcp[at].tolist() + [0]):
        if c != last + 1:
            while open_:
                begin, m, _ = open_.pop()
                first.append(begin), middle.append(m), end.append(last + 1)
        begin = c - 1
        # Of equal values the last one takes all suffixes before it, the others those up to the next.
        while open_ and open_[-1][2] >= value:
            begin, m, _ = open_.pop()
            first.append(begin), middle.append(m), end.append(c)
        open_.append((begin, c, value))
        last = c
    return np.array(first, np.int64), np.array(middle, np.int64), np.array(end, np.int64)


def branching_squares(codes: np.ndarray, depth: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """(starts, periods) of squares of period ``depth`` or more that the next word does not continue."""
    order, rank = suffix_array(codes)
    lcp = common_prefixes(codes, order, rank)
    first, middle, end = _parts(lcp, depth)
    if not len(first):
        return first, first
    left = middle - first <= end - middle
    begin = np.where(left, first, middle)
    size = np.where(left, middle, end) - begin
    other, other_end = np.where(left, middle, first), np.where(left, end, middle)
    part = np.repeat(np.arange(len(size)), size)
    suffix = order[np.arange(len(part)) - np.repeat(np.cumsum(size) - size, size) + begin[part]]
    period = lcp[middle][part]
    starts, periods = [], []
    for partner, start in ((suffix + period, suffix), (suffix - period, suffix - period)):
        inside = (partner >= 0) & (partner < len(codes))
        at = rank[np.where(inside, partner, 0)]
        found = inside & (at >= other[part]) & (at < other_end[part])
        starts.append(start[found])
        periods.append(period[found])
    return np.concatenate(starts), np.concatenate(periods)


def _rotated(codes: np.ndarray, start: int, period: int) -> int:
    """Where the stretch that holds the square at ``start`` begins."""
    step = 16
    while start:
        low = max(0, start - step)
        differs = np.flatnonzero(codes[low:start] != codes[low + period : start + period])
        if len(differs):
            return low + int(differs[-1]) + 1
        start, step = low, 2 * step
    return 0


def periodic_runs(
    codes: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least ``min_words`` words and ``min_repeats`` periods.

    ``min_repeats`` is 2 or more. Runs come by start, then period. A run of a
    short period also shows up with a multiple of it, so short common prefixes,
    which every text has many of, need no look.
    """
    depth = min(
        least_length(q, min_words, min_repeats) // 2 // q * q for q in range(1, max(2, min_words) + 1)
    )
    by_end: dict[int, list[tuple[int, int]]] = {}
    starts, periods = branching_squares(codes, depth)
    for at in np.lexsort((starts, periods)):
        start, period = int(starts[at]), int(periods[at])
        known = by_end.setdefault(start + 2 * period, [])
        if any(begin <= start and period % q == 0 for begin, q in known):
            continue
        square = codes[start : start + 2 * period]
        shortest = next(
            (q for q in range(1, min(depth, period)) if period % q == 0 and np.array_equal(square[q:], square[:-q])), period
        )
        known.append((_rotated(codes, start, shortest), shortest))
    return sorted(
        (begin, end - begin, q)
        for end, found in by_end.items()
        for begin, q in found
        if end - begin >= least_length(q, min_words, min_repeats)
    )


def repeated_words(n: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """For each of ``n`` words, whether some run holds it after that run's first period."""
    change = np.zeros(n + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return np.cumsum(change)[:n] > 0


def _may_have_runs(data: np.ndarray, offsets: np.ndarray, min_words: int, min_repeats: int) -> np.ndarray:
    """Whether each text repeats as many words in a row as the shortest run does."""
    starts, ends, bounds = words(data, offsets)
    texts = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    least = min(least_length(q, min_words, min_repeats) - q for q in range(1, max(2, min_words) + 1))
    hashes, width = range_hashes(data, starts, ends), 1
    while 2 * width <= least:
        hashes = mix(hashes[:-width] * np.uint64(0x9E3779B97F4A7C15) + hashes[width:])
        width *= 2
    whole = texts[: len(hashes)] == texts[width - 1 :][: len(hashes)]
    hashes, texts = mix(hashes[whole] + texts[: len(whole)][whole].astype(np.uint64)), texts[: len(whole)][whole]
    order = np.argsort(hashes)
    found = np.zeros(len(offsets) - 1, bool)
    found[texts[order[1:]][hashes[order[1:]] == hashes[order[:-1]]]] = True
    return found


def find_periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) of every row of ``docs`` (doc_id, text).

    ``collapsed`` is the text's words joined by one space, with only the first
    period of each run kept. A null or empty text has no words, no runs and ''.
    Repeated rows give repeated results, a null doc_id stays null, and other
    columns are ignored. Each text is worked on whole, in the task that reads it.
    """
    kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches):
            numbers, runs, collapsed = [], [], []
            may = _may_have_runs(data, offsets, min_words, min_repeats)
            for i in range(rows.num_rows):
                text = data[offsets[i] : offsets[i + 1]].tobytes().split()
                found: list[tuple[int, int, int]] = []
                numbers.append(len(text))
                if may[i]:
                    seen: dict[bytes, int] = {}
                    codes = np.array([seen.setdefault(w, len(seen)) for w in text], np.int64)
                    found = periodic_runs(codes, min_words, min_repeats)
                    text = [w for w, again in zip(text, repeated_words(len(text), found)) if not again]
                runs.append([dict(zip(("start", "length", "period"), r)) for r in found])
                collapsed.append(b" ".join(text).decode())
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(numbers, pa.int64()), pa.array(runs, kind), pa.array(collapsed, pa.string())],
                ["doc_id", "n_words", "runs", "collapsed"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(find, RUNS)


def run_digests(found: DataFrame) -> DataFrame:
    """One row per document of ``find_periodic_runs``: its number of runs, the run
    repeated most often, and checksums of all runs and of the collapsed text."""
    nothing = F.lit(None).cast("struct<start:long,length:long,period:long>")
    # Compared as whole fractions; runs come in order, so the first of equals stays.
    more = lambda a, b: b.isNull() | (a["length"] * b["period"] > b["length"] * a["period"])
    top = F.aggregate("runs", nothing, lambda best, run: F.when(more(run, best), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]))
    line_text = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    with_top = found.select("*", top.alias("top"), line_text.alias("lines"))
    return with_top.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start", "top.length", "top.period",
        F.expr("top.length * 1000 div top.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
