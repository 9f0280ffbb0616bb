"""Graph operators against brute-force Python on small made-up graphs."""

from __future__ import annotations

import random

from linemart.operators import graph
from linemart.operators.graph import climb_to_root, connected_components


def _brute_roots(parents: dict[str, str | None], null_text="NULL"):
    out = {}
    for node in parents:
        seen, cur, hops = {node}, node, 0
        while True:
            p = parents.get(cur)
            if p is None or p == null_text or p not in parents:
                out[node] = (cur, hops)
                break
            if p in seen:
                out[node] = (None, None)
                break
            seen.add(p)
            cur, hops = p, hops + 1
    return out


def test_climb_matches_brute_force(spark):
    rng = random.Random(7)
    parents = {}
    for i in range(300):
        node = f"n{i:03d}"
        r = rng.random()
        if i == 0 or r < 0.1:
            parents[node] = None
        elif r < 0.15:
            parents[node] = "NULL"
        elif r < 0.2:
            parents[node] = f"missing{i}"
        else:
            parents[node] = f"n{rng.randrange(max(i - 40, 0), i):03d}"
    # A three-node cycle and a chain leading into it.
    parents.update({"c1": "c2", "c2": "c3", "c3": "c1", "t1": "c1", "t2": "t1"})
    df = spark.createDataFrame(list(parents.items()), "id string, parent string")
    got = {r.node: (r.root_id, r.depth) for r in climb_to_root(df, "id", "parent", ("NULL",)).collect()}
    assert got == _brute_roots(parents)


def test_components_match_union_find(spark):
    rng = random.Random(11)
    nodes = [f"p{i:03d}" for i in range(200)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(120)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members: dict[str, list[str]] = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    want = {n: min(ms) for ms in members.values() for n in ms}
    e = spark.createDataFrame(edges, "src string, dst string")
    v = spark.createDataFrame([(n,) for n in nodes], "node string")
    got = {r.node: r.label for r in connected_components(e, v).collect()}
    assert got == want


def test_long_path_needs_few_rounds(spark, monkeypatch):
    # A path whose ids jump between both ends, so that no label travels far in one step.
    n = 1024
    ids = [k // 2 if k % 2 == 0 else n - 1 - k // 2 for k in range(n)]
    rounds = []
    step = graph._hook_to_least
    monkeypatch.setattr(graph, "_hook_to_least", lambda e: rounds.append(1) or step(e))
    e = spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long")
    v = spark.createDataFrame([(i,) for i in ids], "node long")
    assert {r.label for r in connected_components(e, v).collect()} == {0}
    assert len(rounds) <= 25


def test_nodes_without_id_stay(spark):
    nodes = spark.createDataFrame([("a", None), (None, None), (None, "a"), ("b", "a")], "id string, parent string")
    got = [tuple(r) for r in climb_to_root(nodes).collect()]
    assert sorted(got, key=str) == sorted([("a", "a", 0), (None, None, None), (None, "a", 1), ("b", "a", 1)], key=str)
