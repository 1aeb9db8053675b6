from adlens.operators import identity as I
from adlens.operators import profiles as PR
from adlens.operators.tags import keyword_tagger
from adlens.schema import AD_LOG_SCHEMA

NAMES = AD_LOG_SCHEMA.fieldNames()

# (imei, mac, idfa, imeimd5, keywords); identifier values are made up for the test.
ROWS = [
    ("A", "B", "", "", "abc|abc"),
    ("", "B", "C", "", "abc"),
    ("", "", "C", "D", "xyz"),
    ("B", "", "", "", "abc|abc"),
    (" ", "", "", "", "abc"),
    ("Aa", "", "", "", None),
    ("BB", "", "", "", None),
]


def _log(spark):
    data = []
    for i, (imei, mac, idfa, imeimd5, kw) in enumerate(ROWS):
        row = {n: None for n in NAMES}
        row.update(sessionid=f"s{i}", imei=imei, mac=mac, idfa=idfa, imeimd5=imeimd5, keywords=kw)
        data.append(tuple(row[n] for n in NAMES))
    return spark.createDataFrame(data, AD_LOG_SCHEMA)


def test_profiles_link_rows_and_merge_tags(spark):
    log = _log(spark)
    stop = spark.createDataFrame([], "word string")
    comps = I.identity_components(log)
    weights = PR.anchor_tag_weights(log, [keyword_tagger()], stop)
    merged = PR.merge_tags(weights, comps)
    profiles = {}
    for r in PR.user_profiles(merged, comps).collect():
        profiles.setdefault(r.profile_id, {})[r.tag] = r.weight
    assert profiles == {
        "ID: C": {"ID: C": 0, "IM: A": 0, "IMM: D": 0, "MC: B": 0, "Kabc": 3, "Kxyz": 1},
        "IM: B": {"IM: B": 0, "Kabc": 2},
        "IM: Aa": {"IM: Aa": 0},
        "IM: BB": {"IM: BB": 0},
    }
    cells = {r.row_key: r.value for r in PR.profile_cells(PR.user_profiles(merged, comps), "2026-05-07").collect()}
    assert cells["ID: C"] == "ID: C,0,IM: A,0,IMM: D,0,Kabc,3,Kxyz,1,MC: B,0"
    summary = {r.profile_id: tuple(r)[1:] for r in PR.profile_summary(log, comps, merged).collect()}
    assert summary["ID: C"] == (4, 3, 2, 4)
    assert summary["IM: Aa"] == (1, 1, 0, 0)
    sizes = {r.n_ids: r.n_profiles for r in PR.profile_size_distribution(comps).collect()}
    assert sizes == {4: 1, 1: 3}


def test_identifier_lists(spark):
    log = _log(spark)
    ids = {r.sessionid: r.ids for r in I.with_all_ids(log).collect()}
    assert ids["s0"] == ["IM: A", "MC: B"] and ids["s4"] == []
    prim = {r.sessionid: r.primary_id for r in I.with_primary_id(log).collect()}
    assert prim["s1"] == "MAC: B" and prim["s4"] is None
    kept = {r.sessionid for r in I.filter_identified(log).collect()}
    assert "s4" in kept and len(kept) == 7
