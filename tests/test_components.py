import random

import pytest

from adlens.operators.components import ComponentsDidNotConverge, connected_components


def _union_find(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), []).append(v)
    return {v: min(g) for g in groups.values() for v in g}


def _run(spark, edges, vertices=(), kind="bigint"):
    e = spark.createDataFrame(edges, f"src {kind}, dst {kind}")
    v = spark.createDataFrame([(x,) for x in vertices], f"id {kind}")
    return {r.id: r.component for r in connected_components(e, v).collect()}


def test_small_example(spark):
    edges = [(1, 133), (2, 133), (6, 133), (9, 133), (6, 138), (16, 138), (21, 138), (44, 138), (5, 158), (7, 158)]
    got = _run(spark, edges)
    assert {v for v, c in got.items() if c == 1} == {1, 2, 6, 9, 16, 21, 44, 133, 138}
    assert {v for v, c in got.items() if c == 5} == {5, 7, 158}


def test_empty_isolated_self_and_repeats(spark):
    assert _run(spark, [], []) == {}
    got = _run(spark, [(3, 3), (4, 5), (5, 4), (4, 5)], [9, 3])
    assert got == {3: 3, 9: 9, 4: 4, 5: 4}


@pytest.mark.parametrize("shape", ["chain", "cycle", "hub", "random", "negative"])
def test_matches_union_find(spark, shape):
    rnd = random.Random(hash(shape) % 1000)
    ids = []
    while len(ids) < 400:
        x = rnd.randrange(-(2**62), 2**62)
        if x not in ids:
            ids.append(x)
    if shape == "chain":
        edges = [(ids[i], ids[i + 1]) for i in range(len(ids) - 1)]
    elif shape == "cycle":
        edges = [(ids[i], ids[(i + 1) % 150]) for i in range(150)]
    elif shape == "hub":
        edges = [(ids[0], x) for x in ids[1:200]] + [(ids[i], ids[i + 1]) for i in range(200, 399)]
    elif shape == "negative":
        edges = [(-5, 5), (5, -(2**63)), (7, 8)]
        ids = [-5, 5, -(2**63), 7, 8, 0]
    else:
        edges = [(rnd.choice(ids), rnd.choice(ids)) for _ in range(300)]
    got = _run(spark, edges, ids)
    assert got == _union_find(set(ids) | {x for e in edges for x in e}, edges)


def test_string_ids_use_code_point_order(spark):
    edges = [("IM: b", "ID: z"), ("ID: z", "MC: é"), ("Z", "a")]
    got = _run(spark, edges, [], "string")
    assert got == {"IM: b": "ID: z", "ID: z": "ID: z", "MC: é": "ID: z", "Z": "Z", "a": "Z"}


def test_round_limit_raises(spark):
    edges = [(i, i + 1) for i in range(64)]
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    with pytest.raises(ComponentsDidNotConverge):
        connected_components(e, max_rounds=1).collect()


def test_member_rows_regroup_to_component_members(spark, data_root):
    from adlens.plans import graph

    d = f"{data_root}/odd"
    rows = graph.component_member_rows(spark, d).collect()
    regrouped = {}
    for r in rows:
        regrouped.setdefault(r.component, []).append((r.id, r.name, r.age))
    gathered = {
        r.component: [(m.id, m.name, m.age) for m in r.members]
        for r in graph.component_members(spark, d).collect()
    }
    assert {c: sorted(m) for c, m in regrouped.items()} == gathered
    assert len(rows) == sum(r.n_members for r in graph.component_members(spark, d).collect())


def test_edges_are_read_once(spark, tmp_path):
    path = str(tmp_path / "links")
    spark.createDataFrame([(1, 2), (3, 3), (2, 5)], "src long, dst long").write.parquet(path)
    found = connected_components(spark.read.parquet(path))
    assert {tuple(r) for r in found.collect()} == {(1, 1), (2, 1), (5, 1), (3, 3)}
    assert not found.inputFiles() and "parquet" not in found._jdf.queryExecution().toString()


def test_rounds_over_text_ids_link_numbers(spark, monkeypatch):
    from adlens.operators import components

    seen, rounds = [], components.component_edges
    monkeypatch.setattr(components, "component_edges", lambda e, src, *rest: seen.append(dict(e.dtypes)[src]) or rounds(e, src, *rest))
    edges = spark.createDataFrame([("c", "b"), ("b", "a"), ("d", "d"), ("e", None)], "src string, dst string")
    found = {tuple(r) for r in components.connected_components(edges).collect()}
    assert found == {("a", "a"), ("b", "a"), ("c", "a"), ("d", "d"), ("e", "e")} and seen == ["bigint"]
