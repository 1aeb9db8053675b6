"""Campaign reach, stale profiles, shared identifiers, number faults and reply files on hand-made rows."""

from __future__ import annotations

from collections import defaultdict
from itertools import permutations

from pyspark.sql import functions as F

from adlens.functions.identifiers import ID_COLUMNS
from adlens.operators.audience import campaign_reach, stale_profiles
from adlens.operators.identity import identity_components
from adlens.operators.quality import number_faults, shared_identifiers
from adlens.schema import AD_LOG_FIELDS
from adlens.sources.reply_lines import geo_replies, unusable_reply_lines

_FIELDS = [n for n, _ in AD_LOG_FIELDS]


def _log(spark, *rows: dict):
    """Rows with invented device identifiers; columns that are not given are ''."""
    kinds = {"adorderid": "int", "requestmode": "int", "iseffective": "int"}
    names = ["requestdate", *kinds, *ID_COLUMNS]
    schema = ", ".join(f"{n} {kinds.get(n, 'string')}" for n in names)
    return spark.createDataFrame([tuple(r.get(n, 0 if n in kinds else "") for n in names) for r in rows], schema)


def test_reach_counts_users_once(spark):
    show, click = {"adorderid": 7, "requestmode": 2, "iseffective": 1}, {"adorderid": 7, "requestmode": 3, "iseffective": 1}
    log = _log(
        spark,
        show | {"imei": "1"},
        show | {"imei": "1", "mac": "a"},
        show | {"mac": "a"},
        show | {"imei": "2"},
        show,
        click | {"mac": "a"},
        click,
        show | {"imei": "3", "iseffective": 0},
        show | {"imei": "3", "adorderid": 0},
        click | {"adorderid": 8},
    )
    found = {r.adorderid: tuple(r)[1:] for r in campaign_reach(log, identity_components(log)).collect()}
    assert found == {7: (5, 2, 4, 2, 2.0, 1), 8: (0, 1, 0, 0, None, 0)}


def test_a_new_link_makes_a_profile_stale(spark):
    log = _log(
        spark,
        {"requestdate": "2026-05-01", "imei": "1"},
        {"requestdate": "2026-05-01", "imei": "2", "mac": "b"},
        {"requestdate": "2026-05-01", "imei": "9"},
        {"requestdate": "2026-05-03", "imei": "1", "mac": "b"},
    )
    assert [tuple(r) for r in stale_profiles(log, "2026-05-02").collect()] == [("IM: 2", "IM: 1", 2)]
    assert stale_profiles(log, "2026-05-09").isEmpty() and stale_profiles(log, "2026-01-01").isEmpty()


def test_an_identifier_with_many_partners_is_shared(spark):
    rows = [{"imei": "0", "mac": "A"}, {"imei": "0", "mac": "B"}, {"imei": "0", "mac": "C", "idfa": "D"}, {"imei": "5", "mac": "C"}, {}]
    assert [tuple(r) for r in shared_identifiers(_log(spark, *rows)).collect()] == [("IM: 0", 3, 3)]
    assert [tuple(r) for r in shared_identifiers(_log(spark, *rows, rows[0])).collect()] == [("IM: 0", 3, 4)]


def test_shared_identifiers_of_odd_rows(spark):
    """Repeated, lone, blank and missing identifiers are counted as if every row were looked at by itself."""
    kinds = {"imei": "IM", "mac": "MC", "idfa": "ID", "imeimd5": "IMM"}
    values = [None, "", " ", "0", "1", "a: b"]
    rows = [{k: values[(i * (3 + 2 * c) + i // 7) % 6] for c, k in enumerate(kinds)} for i in range(60)]
    rows += [{"imei": "0"}, {"imei": "0"}, {"mac": "alone"}, {}] + [{"imei": "0", "idfa": str(i % 9)} for i in range(20)]
    ids = [[f"{p}: {r[k]}" for k, p in kinds.items() if (r.get(k) or "").strip()] for r in rows]
    partners = defaultdict(set)
    for row in ids:
        for a, b in permutations(row, 2):
            partners[a, b.split(": ")[0]].add(b)
    for least in (0, 1, 2, 3, 4):
        devices = {a: max(len(v) for (x, _), v in partners.items() if x == a) for a, _ in partners}
        expected = {(a, n, sum(a in row for row in ids)) for a, n in devices.items() if n >= least}
        assert {tuple(r) for r in shared_identifiers(_log(spark, *rows), least).collect()} == expected


def _records_sent(plan) -> list[int]:
    """Records that each shuffle of an executed plan wrote, the last shuffle first."""
    name = plan.nodeName()
    if name.startswith("AdaptiveSparkPlan"):
        return _records_sent(plan.executedPlan())
    if name.endswith("QueryStage"):
        return _records_sent(plan.plan())
    own = [plan.metrics().apply("shuffleRecordsWritten").value()] if name == "Exchange" else []
    return own + [n for i in range(plan.children().size()) for n in _records_sent(plan.children().apply(i))]


def test_identifiers_that_occur_together_are_sent_as_one_pair(spark):
    """Rows of five identifiers have ten pairs each; of the kinds, those that are no sign of junk go on only to count rows."""
    found = shared_identifiers(_log(spark, *[{k: f"{k}{i}" for k in ID_COLUMNS[:4]} | {"idfa": "0"} for i in range(40)]))
    assert [tuple(r) for r in found.collect()] == [("ID: 0", 40, 40)]
    per_id, _, pairs, rows = _records_sent(found._jdf.queryExecution().executedPlan())
    assert (rows, pairs) == (40, 40 * 10) and per_id <= 40 * 4 + 4


def test_number_faults_are_counted_per_column(spark):
    def line(**values):
        return ",".join(values.get(n, "0") for n in _FIELDS)

    lines = [line(), line(adprice="", client="1.5"), line(adprice=" 1e3 ", client="+7"), line(adprice="1e400", client="2147483648"), line(adprice="NaN", client="１"), "short,,"]
    found = number_faults(spark.createDataFrame([(v,) for v in lines], "value string"))
    assert found.count() == 37
    faults = {r.field: (r.n_empty, r.n_bad) for r in found.where("n_empty + n_bad > 0").collect()}
    assert faults == {"adprice": (1, 2), "client": (0, 3)}
    assert number_faults(spark.createDataFrame([], "value string")).agg(F.count("*"), F.sum("n_bad")).first()[:] == (37, 0)


def test_reply_lines_are_loaded_or_set_aside(spark):
    good = {1: "5\t1,2\t{}", 2: "05\t \tx\ty", 4: "9223372036854775807\ta\tb", 9: "6\t3,4\t{\n}"}
    bad = {3: "", 5: "{}", 6: "7\t\t{}", 7: "7\t1,2\t", 8: "9223372036854775808\ta\tb", 10: "１\ta\tb", 11: "-1\ta\tb", 12: "7\ta"}
    lines = spark.createDataFrame(sorted((good | bad).items(), reverse=True), "line_no long, value string")
    assert {tuple(r) for r in geo_replies(lines).collect()} == {(5, " ", "x\ty"), (9223372036854775807, "a", "b"), (6, "3,4", "{\n}")}
    assert {r.line_no: r.value for r in unusable_reply_lines(lines).collect()} == bad
