"""Profiles kept up to date by a stream equal those built from the whole log."""

import os

import pytest
from oracle_compare import diff, spark_rows

from adlens.functions.identifiers import ID_COLUMNS
from adlens.operators.identity import identity_components
from adlens.operators.profiles import anchor_tag_weights, merge_tags, user_profiles
from adlens.operators.tags import channel_tagger, keyword_tagger, location_tagger
from adlens.plans.common import stopwords
from adlens.plans.tagging import TAG_INPUTS
from adlens.streaming import profiles as P


def whole(log, taggers, stop):
    components = identity_components(log)
    return user_profiles(merge_tags(anchor_tag_weights(log, taggers, stop), components), components)


def log_rows(spark, *rows):
    """Rows with invented device identifiers; columns that are not given are ''."""
    names = [*ID_COLUMNS, *TAG_INPUTS]
    kinds = {"adspacetype": "int", "adplatformproviderid": "int", "client": "int"}
    schema = ", ".join(f"{n} {kinds.get(n, 'string')}" for n in names)
    return spark.createDataFrame([tuple(r.get(n, 0 if n in kinds else "") for n in names) for r in rows], schema)


def test_a_later_row_joins_two_profiles(spark, scratch):
    stop = spark.createDataFrame([("the",)], "word string")
    batches = [{"imei": "A", "keywords": "abc"}], [{"idfa": "C", "keywords": "abc"}], [{"imei": "A", "idfa": "C", "keywords": "xyz"}]
    for number, rows in enumerate(batches):
        for _ in range(2):  # a batch that is repeated after a stop counts once
            P.add_rows(scratch, number, log_rows(spark, *rows), [keyword_tagger()], stop)
    assert {tuple(r) for r in P.current_profiles(spark, scratch).collect()} == {
        ("ID: C", "ID: C", 0), ("ID: C", "IM: A", 0), ("ID: C", "Kabc", 2), ("ID: C", "Kxyz", 1),
    }


@pytest.mark.parametrize("seed", [1, 2])
def test_any_batch_order_and_a_restart_give_the_same_profiles(spark, data_root, scratch, seed, monkeypatch):
    monkeypatch.setattr(P, "COMPACT_EVERY", 2)
    log = spark.read.parquet(f"{data_root}/sf0.001/adlog.parquet")
    stop = stopwords(spark, f"{data_root}/odd")
    taggers = [channel_tagger(), keyword_tagger(), location_tagger()]
    incoming = os.path.join(scratch, "incoming")
    for part in log.randomSplit([0.5, 0.3, 0.2], seed):
        part.coalesce(1).write.mode("append").parquet(incoming)
        P.start_profiles(spark, incoming, taggers, stop, f"{scratch}/profiles", f"{scratch}/ckpt").awaitTermination()
    found = P.current_profiles(spark, f"{scratch}/profiles")
    assert diff(spark_rows(found), spark_rows(whole(log, taggers, stop))) == ""
