"""Junk identifiers and look-alike scores against plain Python counts."""

import math
from collections import defaultdict

import pytest

from adlens.functions.identifiers import ID_COLUMNS
from adlens.operators.audience import clickers, lookalikes
from adlens.operators.identity import identity_components, with_all_ids
from adlens.operators.trust import junk_identifiers, trusted_identities


def log_of(spark, *rows):
    """Sessions with invented device identifiers; columns that are not given are ''."""
    names = ["sessionid", *ID_COLUMNS]
    return spark.createDataFrame([tuple({"sessionid": str(i), **r}.get(n, "") for n in names) for i, r in enumerate(rows)], ", ".join(f"{n} string" for n in names))


def brute_users(rows, least):
    kind = lambda x: x.split(": ")[0]
    sessions = defaultdict(set)
    for session, ids in rows:
        for x in ids:
            for y in ids:
                if kind(x) != kind(y):
                    sessions[x, kind(y)].add(session)
                    sessions[x, kind(y), y].add(session)
    values = defaultdict(list)
    for key, found in sessions.items():
        if len(key) == 3:
            values[key[:2]].append(len(found))
    junk = {x for (x, k), n in values.items() if len(n) >= least and 2 * max(n) <= len(sessions[x, k])}
    label = {x: x for _, ids in rows for x in ids if x not in junk}
    changed = True
    while changed:
        changed = False
        for _, ids in rows:
            own = [x for x in ids if x not in junk]
            low = min((label[x] for x in own), default=None)
            for x in own:
                changed |= label[x] != low
                label[x] = low
    return {**label, **{x: None for x in junk}}


ZERO = [{"imei": "0", "mac": "A"}, {"imei": "0", "mac": "B"}, {"imei": "0", "mac": "C", "idfa": "D"}]
BUSY = [{"imei": "1", "mac": "A"}] * 4 + [{"imei": "1", "mac": "0"}, {"imei": "1", "mac": "X"}, {"imei": "7", "mac": "0"}, {"imei": "8", "mac": "0"}]


@pytest.mark.parametrize("rows", [ZERO, BUSY, [{}], [{"imei": "5", "mac": " "}, {"imei": "5"}]])
def test_users_on_hand_made_rows(spark, rows):
    log = log_of(spark, *rows)
    found = {r.id: r.profile_id for r in trusted_identities(log, junk_identifiers(log)).collect()}
    assert found == brute_users([(r.sessionid, r.ids) for r in with_all_ids(log).collect()], 3)
    if rows is ZERO:
        assert found["IM: 0"] is None and found["MC: C"] == "ID: D"
    if rows is BUSY:
        assert found["IM: 1"] == "IM: 1" and found["MC: 0"] is None


def test_users_on_the_odd_log(spark, data_root):
    log = spark.read.parquet(f"{data_root}/odd/adlog.parquet").select("sessionid", *ID_COLUMNS)
    junk = junk_identifiers(log).cache()
    rows = [(r.sessionid, r.ids) for r in with_all_ids(log).collect()]
    assert {r.id: r.profile_id for r in trusted_identities(log, junk).collect()} == brute_users(rows, 3)
    assert junk.count() > 0
    everything = {tuple(r) for r in trusted_identities(log, junk.limit(0)).collect()}
    assert everything == {tuple(r) for r in identity_components(log).collect()}


def plain_scores(rows, seed):
    tags, holders = defaultdict(dict), defaultdict(int)
    for profile, tag, weight in rows:
        tags[profile][tag] = weight
        holders[tag] += 1
    value = {p: {t: w * math.log(len(tags) / holders[t]) for t, w in own.items()} for p, own in tags.items()}
    length = lambda v: math.sqrt(sum(x * x for x in v.values()))
    total = defaultdict(float)
    for p in seed:
        for t, x in value[p].items():
            total[t] += x / (length(value[p]) or 1)
    cosine = lambda v: sum(x * total.get(t, 0) for t, x in v.items()) / ((length(v) * length(total)) or 1)
    return {p: cosine(v) for p, v in value.items() if p not in seed}


@pytest.mark.parametrize("seed", [["a", "b"], ["d"], [], ["a", "b", "c", "d", "e"]])
def test_scores_equal_a_plain_count(spark, seed):
    rows = [("a", "x", 2), ("a", "all", 1), ("b", "x", 1), ("b", "y", 3), ("b", "all", 9), ("c", "y", 1), ("c", "all", 1), ("d", "all", 2), ("e", "z", 1), ("e", "x", 4), ("e", "all", 1)]
    merged = spark.createDataFrame(rows, "profile_id string, tag string, weight long")
    found = {r.profile_id: r.score for r in lookalikes(merged, spark.createDataFrame([(p,) for p in seed], "profile_id string")).collect()}
    assert found == pytest.approx(plain_scores(rows, seed))


def test_clickers_are_whole_profiles(spark):
    rows = [(7, 3, 1, "1", "a"), (7, 2, 1, "2", ""), (8, 3, 1, "3", ""), (7, 3, 0, "4", ""), (7, 3, 1, "", "")]
    names = ["advertisersid", "requestmode", "iseffective", *ID_COLUMNS]
    log = spark.createDataFrame([(*r[:3], r[3], r[4], *[""] * (len(ID_COLUMNS) - 2)) for r in rows], ", ".join(f"{n} {'int' if i < 3 else 'string'}" for i, n in enumerate(names)))
    assert [r.profile_id for r in clickers(log, identity_components(log), 7).collect()] == ["IM: 1"]
