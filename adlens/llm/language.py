"""Language identification by rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A language's profile lists its most frequent byte n-grams by rank. A text is
given the language whose profile its own n-gram ranking departs from least:
each of its n-grams adds the distance between the two ranks, or the largest
distance where the profile lacks it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.text import blocks
from adlens.session import read_table

UNKNOWN = "und"
PROFILE_GRAMS = 400
TEXTS_PER_LANGUAGE = 2000
HOLD_OUT = 3

# Bytes that end a word: all of ASCII but its letters. Bytes of longer characters stay.
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = ord(" ")


def top_grams(text: np.ndarray, n: int = PROFILE_GRAMS) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` most frequent byte 1-, 2- and 3-grams of a text with their counts, ties by code."""
    b = _LETTERS[text].astype(np.uint32)
    b = np.concatenate([[32], b, [32]]).astype(np.uint32)
    b = b[np.concatenate([[True], (b[1:] != 32) | (b[:-1] != 32)])]
    two = b[:-1] | b[1:] << 8
    codes = np.concatenate([b[b != 32], two, two[:-1] | b[2:] << 16])
    grams, counts = np.unique(codes, return_counts=True)
    best = np.argsort(-counts, kind="stable")[:n]
    return grams[best], counts[best]


def _lowered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (b.append_column("lowered", pc.utf8_lower(b.column("text"))) for b in batches)


def learn_profiles(docs: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """Each language's most frequent n-grams in order, from (text, lang) rows with a language.

    Fitted on about ``texts_per_language`` texts of each language, chosen by a
    hash of the text. No labelled rows give no profiles.
    """
    rows = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    share = rows.groupBy("lang").agg((F.lit(texts_per_language) / F.count(F.lit(1))).alias("share"))
    # One row per language, of which there are few; without the hint every labelled text would be shuffled by language.
    chosen = rows.join(F.broadcast(share), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("share") * 1_000_000)

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, dict[int, float]] = {}
        for rows, data, offsets in blocks(_lowered(batches), "lowered"):
            for i, lang in enumerate(rows.column("lang").to_pylist()):
                found, counts = top_grams(data[offsets[i] : offsets[i + 1]])
                own = sums.setdefault(lang, {})
                for g, c in zip(found.tolist(), (counts / counts.sum()).tolist()):
                    own[g] = own.get(g, 0.0) + c
        for lang, own in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(own)), pa.array(own.keys(), pa.int64()), pa.array(own.values(), pa.float64())],
                ["lang", "gram", "weight"],
            )

    totals = chosen.mapInArrow(grams, "lang string, gram long, weight double").groupBy("lang", "gram").agg(F.sum("weight").alias("weight"))
    ranked = totals.groupBy("lang").agg(
        F.slice(F.sort_array(F.collect_list(F.struct((-F.round("weight", 6)).alias("w"), "gram"))), 1, PROFILE_GRAMS).getField("gram").alias("grams")
    )
    return {r.lang: np.array(r.grams, np.int64) for r in ranked.collect()}


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], keep_text: bool = False) -> DataFrame:
    """``docs`` with lang_pred and score (0 to 1: how far the best profile leads) in place of any such columns.

    The text column is left out unless ``keep_text``.

    A text that is null or has no letter gets ``und`` and score 0, as does every
    text when there are no profiles. Equal distances go to the first language by name.
    """
    names = sorted(profiles)
    orders = [np.argsort(profiles[n]) for n in names]
    sorted_grams = [profiles[n][o] for n, o in zip(names, orders)]

    def predict(grams: np.ndarray) -> tuple[str, float]:
        ranks = np.arange(len(grams))
        distances = []
        for codes, order in zip(sorted_grams, orders):
            at = np.minimum(np.searchsorted(codes, grams), len(codes) - 1)
            away = np.where(codes[at] == grams, np.abs(order[at] - ranks), PROFILE_GRAMS)
            distances.append(int(away.sum()))
        best = int(np.argmin(distances))
        others = [d for i, d in enumerate(distances) if i != best]
        return names[best], 1.0 - distances[best] / max(1, min(others, default=PROFILE_GRAMS * len(grams)))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(_lowered(batches), "lowered"):
            letters = pc.fill_null(pc.match_substring_regex(rows.column("text"), r"\p{L}"), False).to_pylist()
            found = [
                predict(top_grams(data[offsets[i] : offsets[i + 1]])[0]) if has and names else (UNKNOWN, 0.0)
                for i, has in enumerate(letters)
            ]
            langs, scores = zip(*found)
            found = [pa.array(langs, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), *found], [*kept, "lang_pred", "score"])

    keep = docs.drop("lang_pred", "score")
    rows = keep.select(F.struct(*[F.col(f"`{c}`") for c in keep.columns if c != "text"]).alias("row"), F.col("text").cast("string"))
    kept = ["row", "text"] if keep_text else ["row"]
    found = rows.mapInArrow(scored, rows.select(*kept).schema.add("lang_pred", "string").add("score", "double"))
    return found.select("row.*", *kept[1:], "lang_pred", "score")


def held_out(modulus: int = HOLD_OUT):
    """Whether a row is kept from training: by the checksum of its doc_id; rows without one are not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", held_out())
    profiles = learn_profiles(docs.where(~F.col("held_out")))
    return identify(docs.drop("lang"), profiles).select("doc_id", "held_out", "lang_pred", "score")
