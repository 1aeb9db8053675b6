"""An interpolated modified Kneser-Ney bigram model, counted in Spark and memory-mapped for scoring.

Word pairs are counted per task and then per shard of the history's hash. Every
shard becomes sorted hash arrays in the shared work folder: one of word pairs and
one of words with what the smoothing needs. Scoring tasks map these files instead
of holding them, so a worker's memory does not grow with the model. Every pair of
the training texts is stored, also those seen once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.arrays import joined, mapped_array, runs_of, save_array, shard_of
from adlens.llm.language import held_out
from adlens.llm.text import blocks, hashed_words, mix
from adlens.session import read_table, scratch_path

COUNTED_AT_ONCE = 3_000_000
START, END = np.uint64(0x51A27), np.uint64(0xE11D)

_PACKED = "shard int, keys binary, lengths binary, words binary, counts binary"
# Per word: its count as a history, how many of its followers have count 1, 2 and more, its own distinct histories.
_WORD_FIELDS = 5


def token_stream(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(histories, tokens, bounds): each text's words and its end token, with the token before each."""
    hashes, bounds = hashed_words(data, offsets)
    texts = np.arange(len(bounds) - 1)
    tokens = np.full(len(hashes) + len(texts), END, np.uint64)
    tokens[np.arange(len(hashes)) + np.repeat(texts, np.diff(bounds))] = hashes
    bounds = bounds + np.arange(len(bounds))
    histories = np.concatenate([[START], tokens[:-1]]).astype(np.uint64)
    histories[bounds[:-1]] = START
    return histories, tokens, bounds


def _pair_keys(histories: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix(histories * np.uint64(3) + tokens)


def _summed(histories: np.ndarray, words: np.ndarray, counts: np.ndarray | None) -> tuple[np.ndarray, ...]:
    order = np.lexsort((words, histories))
    h, w = histories[order], words[order]
    first = np.flatnonzero(np.concatenate([[True], (h[1:] != h[:-1]) | (w[1:] != w[:-1])])[: len(h)])
    if not len(first):
        return h, w, np.zeros(0, np.int64)
    n = np.diff(np.append(first, len(h))) if counts is None else np.add.reduceat(counts[order].astype(np.int64), first)
    return h[first], w[first], n


def _stored_counts(counts: np.ndarray) -> np.ndarray:
    """Counts as 32-bit numbers where all of them fit, else as 64-bit ones."""
    return counts.astype("<u4" if not len(counts) or counts.max() < 1 << 32 else "<u8")


def _packed(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int32(), *[pa.binary()] * 4]
    columns = zip(*rows) if rows else [[]] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [f.split()[0] for f in _PACKED.split(", ")])


def _count_pairs(texts: DataFrame, shards: int) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def flush() -> pa.RecordBatch:
            h, w, n = _summed(*(np.concatenate(x) for x in zip(*held)), None)
            cuts = np.searchsorted(shard_of(h, shards), np.arange(shards + 1))
            rows = []
            for s, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
                if b > a:
                    first, lengths = runs_of(h[a:b])
                    rows.append((s, h[a:b][first].tobytes(), lengths.astype("<u4").tobytes(), w[a:b].tobytes(), n[a:b].astype("<u4").tobytes()))
            held.clear()
            return _packed(rows)

        for _, data, offsets in blocks(batches):
            histories, tokens, _ = token_stream(data, offsets)
            held.append((histories, tokens))
            if sum(len(t) for _, t in held) >= COUNTED_AT_ONCE:
                yield flush()
        if held:
            yield flush()

    return texts.select("text").mapInArrow(count, _PACKED)


def _build_pairs(packed: DataFrame, folder: str, shards: int) -> DataFrame:
    """Write the pair arrays of each shard; returns what the shard knows of its words, packed by word shard."""

    def build(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        h = np.repeat(joined(table, "keys", "<u8"), joined(table, "lengths", "<u4"))
        h, w, n = _summed(h, joined(table, "words", "<u8"), joined(table, "counts", "<u4"))
        keys = _pair_keys(h, w)
        order = np.argsort(keys)
        # Pairs lie in the shard of their history, whose sorted keys a lookup searches.
        save_array(folder, f"pairs-{shard}", keys[order])
        save_array(folder, f"pair-counts-{shard}", _stored_counts(n[order]))
        first, _ = runs_of(h)
        of = lambda x: np.add.reduceat(x.astype(np.int64), first)
        as_history = np.stack([of(n), of(n == 1), of(n == 2), of(n > 2), np.zeros(len(first), np.int64)], axis=1)
        known, histories = np.unique(w, return_counts=True)
        as_word = np.zeros((len(known), _WORD_FIELDS), np.int64)
        as_word[:, 4] = histories
        keys, values = np.concatenate([h[first], known]), np.concatenate([as_history, as_word])
        order = np.argsort(keys, kind="stable")
        keys, values = keys[order], values[order]
        cuts = np.searchsorted(shard_of(keys, shards), np.arange(shards + 1))
        rows = [
            (s, keys[a:b].tobytes(), b"", b"", values[a:b].astype("<u8").tobytes())
            for s, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())) if b > a
        ]
        pair_kinds = np.bincount(np.minimum(n, 5), minlength=6)[1:5]
        return pa.Table.from_batches([_packed([*rows, (-1, b"", b"", b"", pair_kinds.astype("<u8").tobytes())])])

    return packed.groupBy("shard").applyInArrow(build, _PACKED)


_SUMMARY = ["tokens", "texts", "words", "pairs_1", "pairs_2", "pairs_3", "pairs_4", "kinds", "words_1", "words_2", "words_3", "words_4"]


def _build_words(packed: DataFrame, folder: str) -> DataFrame:
    """Write the word arrays of each shard; returns sums for the whole model."""

    def build(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        out = dict.fromkeys(_SUMMARY, 0)
        if shard < 0:
            pairs = joined(table, "counts", "<u8").reshape(-1, 4).sum(axis=0)
            out |= {f"pairs_{i + 1}": int(x) for i, x in enumerate(pairs)}
        else:
            keys, values = joined(table, "keys", "<u8"), joined(table, "counts", "<u8").reshape(-1, _WORD_FIELDS)
            order = np.argsort(keys, kind="stable")
            first, _ = runs_of(keys[order])
            keys, values = keys[order][first], np.add.reduceat(values[order].astype(np.int64), first, axis=0)
            save_array(folder, f"words-{shard}", keys)
            save_array(folder, f"word-counts-{shard}", _stored_counts(values))
            histories = values[:, 4]
            kinds = np.bincount(np.minimum(histories, 5), minlength=6)
            out |= {"tokens": int(values[:, 0].sum()), "texts": int(values[keys == START, 0].sum()), "words": int((histories > 0).sum())}
            out |= {"kinds": int(histories.sum())} | {f"words_{i}": int(kinds[i]) for i in range(1, 5)}
        return pa.table({k: pa.array([v], pa.int64()) for k, v in out.items()})

    return packed.groupBy("shard").applyInArrow(build, ", ".join(f"{c} long" for c in _SUMMARY))


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts 0, 1, 2 and more, from how many kinds have count 1 to 4."""
    if not (n1 and n2 and n3 and n4):
        return np.array([0.0, 0.75, 0.75, 0.75])
    y = n1 / (n1 + 2 * n2)
    d = [0.0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.clip(d, [0, 0.05, 0.05, 0.05], [0, 0.95, 1.95, 2.95])


@dataclass
class LanguageModel:
    """Where the arrays lie and the sums that hold for the whole model."""

    folder: str
    shards: int
    sums: dict[str, int] = field(default_factory=dict)

    def _find(self, kind: str, values: str, keys: np.ndarray, by: np.ndarray, width: int) -> np.ndarray:
        """Rows of ``values`` for each key, 0 where it is unknown; ``by`` names the shard."""
        out = np.zeros((len(keys), width), np.int64)
        shard = shard_of(by, self.shards)
        order = np.lexsort((keys, shard))
        cuts = np.searchsorted(shard[order], np.arange(self.shards + 1))
        for s in np.flatnonzero(np.diff(cuts)).tolist():
            at, known = order[cuts[s] : cuts[s + 1]], mapped_array(self.folder, f"{kind}-{s}")
            if known is None or not len(known):
                continue
            place = np.minimum(np.searchsorted(known, keys[at]), len(known) - 1)
            hit = known[place] == keys[at]
            out[at[hit]] = mapped_array(self.folder, f"{values}-{s}")[place[hit]].reshape(-1, width)
        return out

    def token_scores(self, histories: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(log10 probability, training count) of each token after its history."""
        s = self.sums
        words, at = np.unique(np.concatenate([tokens, histories]), return_inverse=True)
        known = self._find("words", "word-counts", words, words, _WORD_FIELDS)
        token, history = known[at[: len(tokens)]], known[at[len(tokens) :]]
        counts = np.where(tokens == END, s["texts"], token[:, 0])
        low = discounts(*(s[f"words_{i}"] for i in range(1, 5)))
        spread = low[1] * s["words_1"] + low[2] * s["words_2"] + low[3] * (s["words"] - s["words_1"] - s["words_2"])
        kinds = max(1, s["kinds"])
        kept = token[:, 4] - low[np.minimum(token[:, 4], 3)]
        unigram = (kept + (spread if s["kinds"] else 1.0) / (s["words"] + 1)) / kinds
        high = discounts(*(s[f"pairs_{i}"] for i in range(1, 5)))
        pair_keys, first, of = np.unique(_pair_keys(histories, tokens), return_index=True, return_inverse=True)
        pairs = self._find("pairs", "pair-counts", pair_keys, histories[first], 1)[of, 0]
        seen = history[:, 0]
        backoff = high[1] * history[:, 1] + high[2] * history[:, 2] + high[3] * history[:, 3]
        found = (pairs - high[np.minimum(pairs, 3)] + backoff * unigram) / np.maximum(seen, 1)
        return np.log10(np.where(seen > 0, found, unigram)), counts


def train(texts: DataFrame) -> LanguageModel:
    """Count ``texts`` (text; null: empty) and write the model's arrays to the shared work folder."""
    spark = texts.sparkSession
    model = LanguageModel(scratch_path(spark, "language-model"), int(spark.conf.get("spark.sql.shuffle.partitions")))
    words = _build_pairs(_count_pairs(texts, model.shards), model.folder, model.shards)
    sums = _build_words(words, model.folder).agg(*[F.sum(c).alias(c) for c in _SUMMARY]).first()
    model.sums = {k: v or 0 for k, v in sums.asDict().items()}
    return model


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) of each row of docs (doc_id, text).

    Scores are log10 probabilities of the text and its end token: score by the
    model, base_score by smoothed word counts alone. A null text is empty.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches):
            histories, tokens, bounds = token_stream(data, offsets)
            found, counts = model.token_scores(histories, tokens)
            base = np.log10((counts + 0.5) / (model.sums["tokens"] + 0.5 * (model.sums["words"] + 1)))
            columns = [np.add.reduceat(x, bounds[:-1]) for x in ((counts > 0).astype(np.int64), base, found)]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(bounds)), *map(pa.array, columns)], ["doc_id", "n_tokens", "n_known", "base_score", "score"]
            )

    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, schema)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under a model of the four fifths that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = train(docs.where(~held_out(5)))
    return score(docs, model).select(
        "doc_id", held_out(5).alias("held_out"), "n_tokens", "n_known", F.lit(model.sums["tokens"]).cast("long").alias("train_tokens"), "base_score", "score"
    )
