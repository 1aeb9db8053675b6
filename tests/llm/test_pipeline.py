"""The corpus pipeline and its stages on made-up documents with odd rows and clashing column names."""

import random
from pathlib import Path

import pytest

import corpus_pipeline as pipeline
from adlens.session import checkpoint_dir

_WORDS = ["".join(random.Random(i).choices("abcdefghijklmnop", k=3 + i % 5)) for i in range(300)]
COLUMNS = "doc_id long, text string, lang string, n_chars int, score double, Lang_Pred string, _row_key string, rows int"


def text(seed, n):
    return " ".join(random.Random(seed).choices(_WORDS, k=n))


SHARED = "\ufffd é" + text(50, 20)
TEXTS = {
    1: text(1, 60), 2: text(1, 60), 3: text(2, 40) + " é" + SHARED + " \ufffd", 4: "ß" + SHARED + text(3, 40) + "\ufffd end",
    5: text(4, 30) + " " + text(99, 18) + " " + text(5, 30), 6: None, 7: "", 8: "12 !", 9: "ñ",
}


@pytest.fixture()
def docs(spark):
    rows = [(i, t, "en", len(t or ""), i / 2, f"p{i}", f"k{i}", i) for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture()
def data_dir(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, text(99, 18))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def kept(docs, stage, spark, data_dir):
    """Ids that a stage keeps, after a check that it leaves all other columns alone."""
    found = stage(spark, docs, data_dir)
    assert found.schema == docs.schema
    rows = {r.doc_id: r for r in found.collect()}
    assert all((r.score, r.Lang_Pred, r._row_key, r.rows) == (i / 2, f"p{i}", f"k{i}", i) for i, r in rows.items())
    return {i: r.text for i, r in rows.items()}


def test_texts_without_a_letter_go(spark, docs, data_dir):
    assert kept(docs, pipeline.in_known_language, spark, data_dir) == {i: t for i, t in TEXTS.items() if i not in (6, 7, 8)}


def test_one_of_two_copies_stays(spark, docs, data_dir):
    assert kept(docs, pipeline.distinct_documents, spark, data_dir) == {i: t for i, t in TEXTS.items() if i != 2}


def test_only_earlier_passages_go(spark, docs, data_dir):
    left = kept(docs, pipeline.without_repeated_passages, spark, data_dir)
    assert left.pop(2) == "" and left.pop(4) == "ß" + text(3, 40) + "\ufffd end"
    assert left == {i: t or "" for i, t in TEXTS.items() if i not in (2, 4)}
    assert pipeline.without_repeated_passages(spark, docs.drop("n_chars"), data_dir).columns == docs.drop("n_chars").columns


def test_benchmark_passages_go(spark, docs, data_dir):
    assert kept(docs, pipeline.without_benchmarks, spark, data_dir) == {i: t for i, t in TEXTS.items() if i != 5}


def test_the_whole_pipeline(spark, data_dir):
    assert {r.doc_id for r in pipeline.run(spark, data_dir).select("doc_id").distinct().collect()} == {1, 3, 4, 9}


def test_stages_leave_only_their_results(spark, data_dir):
    folder = Path(checkpoint_dir(spark).removeprefix("file:")) / "adlens"
    before = set(folder.glob("*"))
    assert pipeline.run(spark, data_dir).count()
    left = {p.name.rsplit("-", 1)[0] for p in set(folder.glob("*")) - before}
    assert left == {name.replace(" ", "-") for name, _ in pipeline.STAGES}
