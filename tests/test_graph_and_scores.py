"""Trading rings against union-find; behaviour features and scores against pandas."""

import json
from decimal import Decimal

import pandas as pd

from ledgerloom.operators import graph
from ledgerloom.operators.graph import connected_components


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_components_of_a_long_chain(spark):
    # a made-up chain 0-1-2-...-199 plus a separate pair
    edges = [(i, i + 1) for i in range(199)] + [(500, 501)]
    df = spark.createDataFrame(edges, "src int, dst int")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {**{i: 0 for i in range(200)}, 500: 500, 501: 500}


def test_a_chain_in_alternating_order_is_one_component_in_few_rounds(spark, monkeypatch):
    rounds = []
    written = graph.materialize
    monkeypatch.setattr(graph, "materialize", lambda df, purpose: rounds.append(purpose) or written(df, purpose))
    order = [*range(0, 1000, 2), *range(999, 0, -2)]
    df = spark.createDataFrame(list(zip(order, order[1:])), "src int, dst int")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == dict.fromkeys(range(1000), 0)
    assert len(rounds) <= 12


def test_null_ends_and_self_links_join_nothing(spark):
    df = spark.createDataFrame([(None, 1), (2, None), (3, 3), (5, 4), (4, 5)], "src int, dst int")
    assert {(r.node, r.component) for r in connected_components(df).collect()} == {(4, 4), (5, 4)}


def _detail(detail):
    try:
        obj = json.loads(detail)
    except (TypeError, ValueError):
        return None, None
    if not isinstance(obj, dict):
        return None, None
    m = obj.get("m")
    i = obj.get("i")
    market = m if isinstance(m, str) else None
    deal = Decimal(i) if isinstance(i, int) and not isinstance(i, bool) and i >= 0 else None
    return market, deal
