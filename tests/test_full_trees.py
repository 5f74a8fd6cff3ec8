"""Trees of any depth against a plain recursive one."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskframe.operators import full_trees


def impurity(labels, criterion):
    shares = [labels.count(c) / len(labels) for c in set(labels)]
    return 1 - sum(p * p for p in shares) if criterion == "gini" else -sum(p * math.log2(p) for p in shares)


def plain_tree(rows, criterion, min_leaf):
    """Rows are (s, x, label); a question is (feature, value), and nested tuples hold question, yes and no."""
    labels = [r[2] for r in rows]
    best = (0, None)
    for feature in (0, 1):
        for value in sorted({r[feature] for r in rows} - {None}):
            yes = [r for r in rows if r[feature] is not None and (r[feature] >= value if feature else r[feature] == value)]
            no = [r for r in rows if r not in yes]
            if min(len(yes), len(no)) < min_leaf:
                continue
            gain = impurity(labels, criterion) - sum(len(p) / len(rows) * impurity([r[2] for r in p], criterion) for p in (yes, no))
            if round(gain, 12) > best[0]:
                best = (round(gain, 12), ((feature, value), yes, no))
    if best[1] is None:
        return tuple(labels.count(c) for c in (0, 1, 2))
    question, yes, no = best[1]
    return question, plain_tree(yes, criterion, min_leaf), plain_tree(no, criterion, min_leaf)


def nested(nodes, number):
    r = nodes[number]
    if r.is_leaf:
        return r.n_0, r.n_1, r.n_2
    question = (0, r.value_str) if r.op == "==" else (1, r.value_num)
    assert r.n == nodes[r.yes_id].n + nodes[r.no_id].n and nodes[r.yes_id].depth == r.depth + 1
    return question, nested(nodes, r.yes_id), nested(nodes, r.no_id)


@pytest.mark.parametrize("criterion, min_leaf, task_rows", [("gini", 1, 1000), ("gini", 1, 120), ("entropy", 3, 1000)])
def test_three_classes_equal_a_plain_tree(spark, criterion, min_leaf, task_rows):
    rng = random.Random(5)
    rows = [(rng.choice(["a", "b", "ä", None]), rng.choice([None, *map(float, range(30))]), rng.randrange(3)) for _ in range(200)]
    df = spark.createDataFrame([*rows, ("a", 1.0, None), ("a", 1.0, 9)], "s string, x double, target int")
    found = full_trees.grow_full_tree(df, ("s", "x"), classes=(0, 1, 2), criterion=criterion, min_leaf=min_leaf, task_rows=task_rows)
    nodes = {r.node_id: r for r in found.collect()}
    assert max(r.depth for r in nodes.values()) > 5
    assert nested(nodes, min(nodes)) == plain_tree(rows, criterion, min_leaf)


def test_deep_tree_and_its_scores(spark, tmp_path):
    # Labels alternate, so single rows have to be told apart.
    rows = [(float(i), i % 2) for i in range(300)] + [(None, 1), (float("nan"), 1)]
    df = spark.createDataFrame(rows, "x double, target int")
    full_trees.grow_full_tree(df, ("x",)).write.parquet(str(tmp_path / "tree"))
    nodes = spark.read.parquet(str(tmp_path / "tree"))
    assert nodes.agg(F.max("depth")).first()[0] > 60
    scored = full_trees.score_with_full_tree(df, nodes).collect()
    assert len(scored) == 302
    # Missing values answer no even to the smallest value, so they have a leaf of their own.
    assert all(r.label == r.target and r.shares[r.target] == 1 for r in scored)
    sizes = {r.node_id: r.n for r in nodes.where("is_leaf").collect()}
    assert Counter(r.leaf_id for r in scored) == sizes


def test_joined_scores_equal_scores_in_batches(spark, tmp_path):
    rng = random.Random(8)
    rows = [(rng.choice(["a", "b", None]), rng.choice([None, 1.0, 2.0, 3.0]), rng.randrange(2)) for _ in range(60)]
    df = spark.createDataFrame(rows, "s string, x double, target int")
    full_trees.grow_full_tree(df, ("s", "x")).write.parquet(str(tmp_path / "tree"))
    nodes = spark.read.parquet(str(tmp_path / "tree"))
    in_batches, joined = (Counter(map(str, full_trees.score_with_full_tree(df, nodes, broadcast_nodes=n).collect())) for n in (1000, 0))
    assert in_batches == joined


def test_no_rows_give_no_nodes(spark):
    df = spark.createDataFrame([], "s string, x double, target int")
    assert full_trees.grow_full_tree(df, ("s", "x")).count() == 0


def test_nodes_that_fit_one_task_take_no_further_pass(spark, monkeypatch):
    passes, persist = [], full_trees.persist_result
    monkeypatch.setattr(full_trees, "persist_result", lambda *args: passes.append(args[2]) or persist(*args))
    df = spark.range(30_000).selectExpr("id AS x", "int(id >= 15000) AS target")
    nodes = full_trees.grow_full_tree(df, ("x",)).collect()
    assert passes == ["tree-rows"] and sorted(r.n for r in nodes) == [15_000, 15_000, 30_000]
