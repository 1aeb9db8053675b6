"""Which tokens of two tokenizers stand for the same stretch of each text.

Where a token of either kind ends at the same byte, the tokens since the last
such place form a group. A byte range of a text, read alone, gives a fragment:
the tokens up to its first common end (open, since the group may have begun
earlier), closed groups, and the tokens after its last common end (open too).
Joining two neighbouring fragments closes the group between them, and it does not matter
in which order neighbours are joined. So a very long text is cut into byte
ranges that different tasks encode, and a tree of joins puts it together.

Neither tokenizer merges across a space that follows a character which is no
white space. Texts are encoded between such places, and frequent stretches come
from a memo.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.arrays import mapped_array, save_array
from adlens.llm.text import blocks
from adlens.session import read_table, scratch_path

RANGE_BYTES = 1 << 17
FAN_IN = 8
MEMO_ENTRIES = 400_000
_BLOCK_BYTES = 1 << 20
_PACK_RUNS = 200

# From a space after a character that is no white space to the next such space.
_RUNS = re.compile(r"\s*\S+(?:[^\S ]\s*\S+)*(?:[^\S ]\s*\Z)?|\s+")

ALIGNED = (
    "doc_id long, n_a long, n_b long, n_groups long, groups string, "
    "link_a array<int>, link_b array<int>, link_n array<int>"
)
_RANGES = "text_key long, doc_id long, part long, parts long, text string, low long, high long"
_FRAGMENTS = (
    "text_key long, doc_id long, part long, spelled boolean, cut boolean, n_a long, n_b long, n_groups long, groups string, "
    "first_a array<int>, first_b array<int>, last_a array<int>, last_b array<int>, "
    "link_a array<int>, link_b array<int>, link_n array<int>"
)
_NONE = np.zeros(0, np.int32)


def _byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves, the others for the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Tokens:
    """A ids and B ids of several texts: text i has a[a_bounds[i]:a_bounds[i + 1]], and b likewise.

    A text that the tokens of A or B do not spell is not ``spelled`` and has none.
    """

    runs: list[str]
    spelled: np.ndarray
    a: np.ndarray
    b: np.ndarray
    a_bounds: np.ndarray
    b_bounds: np.ndarray


class TokenPair:
    """Encodes texts with a byte-level tokenizer file (A) and a sentencepiece model (B).

    Special tokens are never used; their strings in a text are plain text.
    """

    def __init__(self, a_file: str, b_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_file(a_file)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_file=b_file)
        to_byte = _byte_of_character()
        tokens = [self._a.id_to_token(i) or "" for i in range(self._a.get_vocab_size())]
        self.a_bytes = [bytes(to_byte.get(c, 0) for c in t) for t in tokens]
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.a_size = np.array([len(t) for t in self.a_bytes], np.int64)
        self.b_size = np.array([len(t) for t in self.b_bytes], np.int64)
        # Written ids with what may follow them: inside a group, or at the end of its A or B tokens.
        texts = [f"{i}{mark}" for n, marks in ((len(tokens), ",|"), (len(pieces), ",;")) for mark in marks for i in range(n)]
        self.written = np.array(texts, object)
        self._memo: dict[str, tuple[str, bytes, bytes] | None] = {}

    def _separately(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray], list[bool]]:
        a = [np.array(x.ids, np.int64) for x in self._a.encode_batch_fast(texts, add_special_tokens=False)]
        # B adds no space to nothing, but a space at the end of a text is a token of its own.
        b = [np.array(x or [self._b.piece_to_id("▁")], np.int64) for x in self._b.encode([t[1:] for t in texts], num_threads=1)]
        spells = lambda ids, table, text: b"".join([table[i] for i in ids.tolist()]) == text
        return a, b, [
            spells(x, self.a_bytes, t) and spells(y, self.b_bytes, t) for x, y, t in zip(a, b, (t.encode() for t in texts))
        ]

    def encode(self, runs: list[str]) -> Tokens:
        """The tokens of each run of text, which starts with a space and can follow any that ends with no white space."""
        spaced = [r for r in runs if r[-1].isspace()]
        plain = [r for r in runs if not r[-1].isspace()] if spaced else runs
        packs = [plain[i : i + _PACK_RUNS] for i in range(0, len(plain), _PACK_RUNS)] + [[r] for r in spaced]
        a, b, spelled = self._separately(["".join(p) for p in packs])
        wrong = [i for i, same in enumerate(spelled) if not same and len(packs[i]) > 1]
        alone = [r for i in wrong for r in packs[i]]
        keep = [i for i in range(len(packs)) if i not in set(wrong)]
        more = self._separately(alone) if alone else ([], [], [])
        a, b, spelled = ([x[i] for i in keep] + y for x, y in zip((a, b, spelled), more))
        packs = [packs[i] for i in keep] + [[r] for r in alone]
        runs = [r for p in packs for r in p]
        told = np.repeat(spelled, [len(p) for p in packs])
        sizes = np.array([len(r.encode()) for r in runs], np.int64) * told
        ids = [np.concatenate([np.zeros(0, np.int64), *(x for x, same in zip(side, spelled) if same)]) for side in (a, b)]
        bounds = [
            np.concatenate([[0], np.searchsorted(np.cumsum(size[x]), np.cumsum(sizes), "right")])
            for x, size in zip(ids, (self.a_size, self.b_size))
        ]
        return Tokens(runs, told, *ids, *bounds)

    def groups(self, texts: list[str]) -> list[list[tuple[str, bytes, bytes]] | None]:
        """The groups of each text, which starts with a space, run by run: written form, links, and numbers of
        A tokens, B tokens and groups. None where the tokens of A or B do not spell the text."""
        memo = self._memo
        if len(memo) > MEMO_ENTRIES:
            memo.clear()
        runs = [_RUNS.findall(t) for t in texts]
        new = list(set().union(*runs).difference(memo))
        if new:
            t = self.encode(new)
            g = groups_of(self, t)
            links, ends = g.links.tobytes(), (8 * g.bounds).tolist()
            numbers = np.stack([np.diff(t.a_bounds), np.diff(t.b_bounds), g.numbers], axis=1).astype(np.int64).tobytes()
            for i, (run, same, written) in enumerate(zip(t.runs, t.spelled.tolist(), g.written)):
                memo[run] = (written, links[ends[i] : ends[i + 1]], numbers[24 * i : 24 * i + 24]) if same else None
        out = [[memo[r] for r in text] for text in runs]
        for r in new:
            if len(r) > 40:
                del memo[r]
        return [None if None in text else text for text in out]


@lru_cache(maxsize=2)
def token_pair(a_file: str, b_file: str) -> TokenPair:
    """One pair of tokenizers per worker process and files."""
    return TokenPair(a_file, b_file)


@dataclass
class Groups:
    """The groups of several texts: their number and written form per text, and their links.

    Text i has ``links[bounds[i]:bounds[i + 1]]``; a link is its A id times the size of B's vocabulary plus its B id.
    """

    numbers: np.ndarray
    written: list[str]
    bounds: np.ndarray
    links: np.ndarray


def groups_of(pair: TokenPair, t: Tokens) -> Groups:
    """Groups of the texts of ``t``; the A tokens of each spell the same bytes as its B tokens."""
    a_ends, b_ends = np.cumsum(pair.a_size[t.a]), np.cumsum(pair.b_size[t.b])
    ends_a, ends_b = (np.zeros(int(a_ends[-1]) + 1 if len(a_ends) else 1, np.int64) for _ in range(2))
    ends_a[a_ends] = 1
    ends_b[b_ends] = 1
    last_a, last_b = ends_b[a_ends], ends_a[b_ends]
    # The A tokens of a group stand before its B tokens.
    out = np.empty(len(t.a) + len(t.b), object)
    before_b, before_a = np.concatenate([[0], np.flatnonzero(last_b) + 1]), np.flatnonzero(last_a) + 1
    out[np.arange(len(t.a)) + before_b[np.cumsum(last_a) - last_a]] = pair.written[t.a + last_a * len(pair.a_size)]
    out[np.arange(len(t.b)) + before_a[np.cumsum(last_b) - last_b]] = pair.written[
        t.b + 2 * len(pair.a_size) + last_b * len(pair.b_size)
    ]
    listed, cuts = out.tolist(), (t.a_bounds + t.b_bounds).tolist()
    written = ["".join(listed[x:y])[:-1] for x, y in zip(cuts, cuts[1:])]
    # Between two neighbouring ends of any kind lie one A token and one B token, which overlap there only.
    ends = np.flatnonzero(ends_a | ends_b)
    in_a, in_b = (np.cumsum(x)[ends] - x[ends] for x in (ends_a, ends_b))
    numbers = np.diff(np.concatenate([[0], np.cumsum(last_a)])[t.a_bounds])
    bounds = t.a_bounds + t.b_bounds - np.concatenate([[0], np.cumsum(numbers)])
    return Groups(numbers, written, bounds, t.a[in_a] * len(pair.b_size) + t.b[in_b])


def counted_links(pair: TokenPair, links: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(bounds, A ids, B ids, times) of the different links of each text."""
    across = np.int64(len(pair.a_size)) * len(pair.b_size)
    texts = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    keys, times = np.unique(texts * across + links, return_counts=True)
    own, key = np.divmod(keys, across)
    return np.searchsorted(own, np.arange(len(bounds))), *np.divmod(key, len(pair.b_size)), times


@dataclass
class Fragment:
    """What a byte range of a text says about its groups; ``joined`` is associative, ``Fragment()`` neutral.

    ``cut`` tells whether both kinds of tokens end together somewhere in the range.
    If not, all its tokens are in ``first``.
    """

    spelled: bool = True
    cut: bool = False
    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    groups: str = ""
    first: tuple[np.ndarray, np.ndarray] = (_NONE, _NONE)
    last: tuple[np.ndarray, np.ndarray] = (_NONE, _NONE)
    links: tuple[np.ndarray, np.ndarray, np.ndarray] = field(default=(_NONE, _NONE, _NONE))


def _closed(pair: TokenPair, a: np.ndarray, b: np.ndarray) -> Fragment:
    """Tokens that start and end together, as closed groups only."""
    if not len(a):
        return Fragment(cut=True)
    whole = Tokens([], np.array([True]), a.astype(np.int64), b.astype(np.int64), np.array([0, len(a)]), np.array([0, len(b)]))
    g = groups_of(pair, whole)
    return Fragment(True, True, len(a), len(b), int(g.numbers[0]), g.written[0], links=counted_links(pair, g.links, g.bounds)[1:])


def _added(links: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    a, b, n = (np.concatenate(x).astype(np.int64) for x in zip(*links))
    keys, at = np.unique((a << 32) | b, return_inverse=True)
    return keys >> 32, keys & 0xFFFFFFFF, np.bincount(at, n, len(keys)).astype(np.int64)


def range_fragment(pair: TokenPair, text: str, low: int, high: int) -> Fragment:
    """The fragment of the tokens of ``text`` that end after byte ``low`` and not after byte ``high``."""
    tokens = pair.encode([text])
    if not tokens.spelled[0]:
        return Fragment(spelled=False)
    a, b = tokens.a, tokens.b
    a_ends, b_ends = np.cumsum(pair.a_size[a]), np.cumsum(pair.b_size[b])
    common = np.intersect1d(a_ends, b_ends, assume_unique=True)
    common = common[(common > low) & (common <= high)]
    if not len(common):
        return Fragment(first=tuple(x[(e > low) & (e <= high)] for x, e in ((a, a_ends), (b, b_ends))))
    part = lambda after, until: [x[(e > after) & (e <= until)] for x, e in ((a, a_ends), (b, b_ends))]
    inner = _closed(pair, *part(common[0], common[-1]))
    inner.first, inner.last = tuple(part(low, common[0])), tuple(part(common[-1], high))
    return inner


def joined(pair: TokenPair, fragments: list[Fragment]) -> Fragment:
    """One fragment for neighbouring ranges, in their order."""
    if not all(f.spelled for f in fragments):
        return Fragment(spelled=False)
    first: tuple[np.ndarray, np.ndarray] | None = None
    open_: list[tuple[np.ndarray, np.ndarray]] = []
    closed: list[Fragment] = []
    together = lambda parts: tuple(np.concatenate(x) for x in zip((_NONE, _NONE), *parts))
    for f in fragments:
        open_.append(f.first)
        if f.cut:
            if first is None:
                first = together(open_)
            else:
                closed.append(_closed(pair, *together(open_)))
            closed.append(f)
            open_ = [f.last]
    if first is None:
        return Fragment(first=together(open_))
    return Fragment(
        True, True, sum(f.n_a for f in closed), sum(f.n_b for f in closed), sum(f.n_groups for f in closed),
        ";".join(f.groups for f in closed if f.n_groups), first, together(open_), _added([f.links for f in closed]),
    )


def finished(pair: TokenPair, whole: Fragment) -> Fragment:
    """The fragment of a whole text, whose start and end are common."""
    if not whole.spelled:
        return Fragment()
    # A fragment with nothing in it but a common end stands for either border of the text.
    return joined(pair, [Fragment(cut=True), whole, Fragment(cut=True)])


def byte_ranges(text: str, size: int) -> list[tuple[str, int, int]]:
    """(stretch, low, high): byte ranges of a space and ``text``, about ``size`` bytes each.

    A range covers bytes ``low`` to ``high`` of its stretch, which reaches to the
    nearest places where both tokenizers can be cut. Where none is near, the range grows.
    """
    data = b" " + text.encode()
    view = np.frombuffer(data, np.uint8)
    safe = np.flatnonzero((view[1:] == 0x20) & (view[:-1] > 0x20) & (view[:-1] < 0x7F)) + 1
    safe = np.concatenate([[0], safe, [len(data)]])
    out, low = [], 0
    while low < len(data):
        high = min(low + size, len(data))
        begin = int(safe[np.searchsorted(safe, low, "right") - 1])
        end = int(safe[np.searchsorted(safe, high)])
        if end > high + size:
            high = end
        out.append((data[begin:end].decode(), low - begin, high - begin))
        low = high
    return out


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)])
    flat = np.concatenate([_NONE, *values]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))


def _fragment_rows(keys: list[tuple[int, int | None, int]], found: list[Fragment]) -> pa.RecordBatch:
    text_key, doc_id, part = zip(*keys)
    columns = [pa.array(x, pa.int64()) for x in (text_key, doc_id, part)]
    columns += [pa.array([getattr(f, c) for f in found]) for c in ("spelled", "cut", "n_a", "n_b", "n_groups", "groups")]
    columns += [_lists([f.first[i] for f in found]) for i in (0, 1)] + [_lists([f.last[i] for f in found]) for i in (0, 1)]
    columns += [_lists([f.links[i] for f in found]) for i in (0, 1, 2)]
    return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _FRAGMENTS.split(", ")])


def _read_fragments(rows: pa.Table) -> list[Fragment]:
    out = []
    for i in range(rows.num_rows):
        x = {c: rows.column(c)[i] for c in rows.column_names}
        ids = {c: np.asarray(x[c].values, np.int32) for c in ("first_a", "first_b", "last_a", "last_b", "link_a", "link_b", "link_n")}
        out.append(
            Fragment(
                *[x[c].as_py() for c in ("spelled", "cut", "n_a", "n_b", "n_groups", "groups")],
                (ids["first_a"], ids["first_b"]), (ids["last_a"], ids["last_b"]), (ids["link_a"], ids["link_b"], ids["link_n"]),
            )
        )
    return out


def _align_long(docs: DataFrame, a_file: str, b_file: str, size: int) -> DataFrame | None:
    """Aligned texts of ``docs``, each cut into byte ranges of ``size``; None if there are none."""
    spark = docs.sparkSession

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        key = TaskContext.get().partitionId() << 40
        for batch in batches:
            for doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text"))):
                ranges = byte_ranges(text, size)
                rows = [(key, doc_id, i, len(ranges), *r) for i, r in enumerate(ranges)]
                names = [c.split()[0] for c in _RANGES.split(", ")]
                types = [pa.string() if c == "text" else pa.int64() for c in names]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                key += 1

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in batch.to_pylist():
                found = range_fragment(token_pair(a_file, b_file), x["text"], x["low"], x["high"])
                yield _fragment_rows([(x["text_key"], x["doc_id"], x["part"])], [found])

    def join(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("part")
        found = joined(token_pair(a_file, b_file), _read_fragments(rows))
        key = tuple(rows.column(c)[0].as_py() for c in ("text_key", "doc_id", "part"))
        return pa.Table.from_batches([_fragment_rows([(*key[:2], key[2] // FAN_IN)], [found])])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            found = [finished(token_pair(a_file, b_file), f) for f in _read_fragments(table)]
            rows = _fragment_rows([(0, d, 0) for d in batch.column("doc_id").to_pylist()], found)
            yield rows.select([c.split()[0] for c in ALIGNED.split(", ")])

    # Stored, so that the keys given here stay the same when a task is repeated.
    path = scratch_path(spark, "byte-ranges")
    docs.mapInArrow(cut, _RANGES).write.parquet(path)
    ranges = spark.read.schema(_RANGES).parquet(path)
    parts = ranges.agg(F.max("parts")).first()[0]
    if parts is None:
        return None
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = ranges.repartition(tasks, "text_key", "part").mapInArrow(encode, _FRAGMENTS)
    while parts > 1:
        found = found.groupBy("text_key", F.floor(F.col("part") / FAN_IN).alias("_span")).applyInArrow(join, _FRAGMENTS)
        parts = -(-parts // FAN_IN)
    return found.mapInArrow(finish, ALIGNED)


def align_tokens(docs: DataFrame, a_file: str | None = None, b_file: str | None = None, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The groups and links of every row of ``docs`` (doc_id, text); other columns are ignored.

    A encodes a space and the text, B the text, to which it adds the space.
    ``groups`` holds each group's A ids and B ids in decimal, as in ``1,2|3;4|5,6``.
    A pair of an A token and a B token that overlap is a link; ``link_n`` counts
    those of A id ``link_a`` and B id ``link_b`` in the text. A null or empty text,
    and one that A or B cannot spell, has no tokens: zeros, '' and no links.
    Repeated rows give repeated results, and a null doc_id stays null.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    a_path, b_path = a_file or os.path.join(folder, "byte_bpe_50k.json"), b_file or os.path.join(folder, "piece_bpe_32k.model")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _ in blocks(batches, max_bytes=_BLOCK_BYTES):
            pair = token_pair(a_path, b_path)
            found = [x or [] for x in pair.groups([" " + t if t else "" for t in rows.column("text").to_pylist()])]
            ends = np.cumsum([0, *map(len, found)])
            runs = [r for text in found for r in text]
            numbers = np.frombuffer(b"".join([r[2] for r in runs]), np.int64).reshape(-1, 3)
            totals = np.concatenate([np.zeros((1, 3), np.int64), np.cumsum(numbers, axis=0)])[ends]
            n_a, n_b, n_groups = np.diff(totals, axis=0).T
            links = np.frombuffer(b"".join([r[1] for r in runs]), np.int64)
            bounds, *columns = counted_links(pair, links, totals @ np.array([1, 1, -1]))
            lists = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(x, pa.int32())) for x in columns]
            written = pa.array([";".join([r[0] for r in text]) for text in found], pa.string())
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(n_a), pa.array(n_b), pa.array(n_groups), written, *lists],
                [c.split()[0] for c in ALIGNED.split(", ")],
            )

    plain = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    long = F.coalesce(F.octet_length("text") > range_bytes, F.lit(False))
    aligned = plain.where(~long).mapInArrow(align, ALIGNED)
    cut = _align_long(plain.where(long), a_path, b_path, range_bytes)
    return aligned if cut is None else aligned.unionByName(cut)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """(a, b, n_docs): in how many rows of ``aligned`` the A id is linked to the B id."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            columns = [pa.array((keys >> 32).astype(np.int32)), pa.array((keys & 0xFFFFFFFF).astype(np.int32)), pa.array(n)]
            return pa.RecordBatch.from_arrays(columns, ["a", "b", "n"])

        held, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            a, b = (batch.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in ("link_a", "link_b"))
            keys, n = np.unique((a << 32) | b, return_counts=True)
            both, at = np.unique(np.concatenate([held, keys]), return_inverse=True)
            held, sums = both, np.bincount(at, np.concatenate([sums, n]), len(both)).astype(np.int64)
            if len(held) > 1 << 22:
                yield rows(held, sums)
                held, sums = held[:0], sums[:0]
        yield rows(held, sums)

    parts = aligned.select("link_a", "link_b").mapInArrow(count, "a int, b int, n long")
    return parts.groupBy("a", "b").agg(F.sum("n").alias("n_docs"))


def with_pair_counts(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` (links to the B ids that their A id is linked to in most
    documents) and ``count_sum`` (over links, in how many documents the two ids are linked).

    ``aligned`` is read twice, so it should be a stored table. The counts of all
    pairs are stored as sorted arrays, which tasks map into memory. Only ids that can share
    bytes form a pair, so the two vocabularies bound their number, whatever the corpus.
    """
    spark = aligned.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = scratch_path(spark, "pair-counts")

    def save(rows: pa.Table) -> pa.Table:
        a, b, n = (rows.column(c).to_numpy() for c in ("a", "b", "n_docs"))
        keys = (a.astype(np.int64) << 32) | b
        order = np.argsort(keys)
        a, n = a[order], n[order]
        first = np.flatnonzero(np.concatenate([[True], a[1:] != a[:-1]]))
        most = np.repeat(np.maximum.reduceat(n, first), np.diff(np.append(first, len(a))))
        shard = int(a[0]) % shards
        save_array(folder, f"keys-{shard}", keys[order])
        # Counts of an A id's best pairs are stored below zero.
        save_array(folder, f"counts-{shard}", np.where(n == most, -n, n))
        return pa.table({"pairs": pa.array([len(a)], pa.int64())})

    count_pairs(aligned).groupBy((F.col("a") % shards).alias("_shard")).applyInArrow(save, "pairs long").agg(F.sum("pairs")).first()
    kept = [c for c in aligned.columns if not c.startswith("link_")]
    schema = ", ".join([*(f"`{c}` {aligned.schema[c].dataType.simpleString()}" for c in kept), "n_links long, n_best long, count_sum long"])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, n = (batch.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in ("link_a", "link_b", "link_n"))
            sizes = batch.column("link_n").value_lengths().to_numpy(zero_copy_only=False)
            keys, found = (a << 32) | b, np.zeros(len(a), np.int64)
            order = np.argsort(a % shards, kind="stable")
            cuts = np.searchsorted((a % shards)[order], np.arange(shards + 1))
            for shard in np.flatnonzero(np.diff(cuts)).tolist():
                at = order[cuts[shard] : cuts[shard + 1]]
                found[at] = mapped_array(folder, f"counts-{shard}")[np.searchsorted(mapped_array(folder, f"keys-{shard}"), keys[at])]
            ends = np.cumsum([0, *sizes])
            total = lambda x: pa.array(np.diff(np.concatenate([[0], np.cumsum(x)])[ends]))
            columns = [batch.column(c) for c in kept] + [total(n), total(np.where(found < 0, n, 0)), total(n * np.abs(found))]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "n_links", "n_best", "count_sum"])

    return aligned.mapInArrow(look_up, schema)


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of both tokenizers line up in every document, and how common its links are."""
    checksum = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    found = align_tokens(read_table(spark, data_dir, "documents"))
    path = scratch_path(spark, "alignments")
    found.select("doc_id", "n_a", "n_b", "n_groups", checksum.alias("groups_sha256"), "link_a", "link_b", "link_n").write.parquet(path)
    return with_pair_counts(spark.read.parquet(path)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
