"""Decision trees without a depth limit, for two or more classes.

A node with many rows is split with grouped counts over all tasks, as in ``trees``. Once a node's rows fit
one task, the whole part of the tree below it is grown there, so the number of jobs depends on how often
the table must be halved and not on how deep the tree gets. Questions, gains and ties are the same in both.

The tree is a table in which each node names the nodes that its answers lead to. Scoring hands trees of up to a million
nodes to every task; a larger tree is joined once per level.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..plans.output import persist_result
from . import trees

#: Nodes with at most this many rows are finished in one task.
TASK_ROWS = 200_000
#: Larger trees (about 60 bytes a node) are joined, not broadcast.
BROADCAST_NODES = 1_000_000
#: Levels that scoring joins before it writes the rows and starts from the written table.
LEVELS_PER_TABLE = 10

_QUESTION = "feature string, op string, value_str string, value_num double, yes_id bigint, no_id bigint"


def _gini(counts: np.ndarray) -> np.ndarray:
    n = counts.sum(-1)
    return np.where(n > 0, 1 - (counts * counts).sum(-1) / np.maximum(n * n, 1), 0.0)


def _entropy(counts: np.ndarray) -> np.ndarray:
    share = counts / np.maximum(counts.sum(-1, keepdims=True), 1)
    return -(share * np.log2(np.where(share > 0, share, 1.0))).sum(-1)


CRITERIA = {"gini": (trees.gini, _gini), "entropy": (trees.entropy, _entropy)}


def _best_question(columns: list[np.ndarray], ordered: list[bool], labels: np.ndarray, counts: np.ndarray, impurity,
                   min_leaf: int) -> tuple[int, float] | None:
    """Number of the feature and value of the best question with a gain; values below the first (NaN) are missing."""
    best, found, k = 0, None, len(counts)
    for number, (values, by_size) in enumerate(zip(columns, ordered)):
        known = ~np.isnan(values)
        held, at = np.unique(values[known], return_inverse=True)
        yes = np.bincount(at * k + labels[known], minlength=len(held) * k).reshape(-1, k).astype(float)
        if by_size:
            yes = yes[::-1].cumsum(0)[::-1]
        no = counts - yes
        n_yes, n_no = yes.sum(1), no.sum(1)
        gain = impurity(counts) - n_yes / counts.sum() * impurity(yes) - n_no / counts.sum() * impurity(no)
        gain = np.where((n_yes >= min_leaf) & (n_no >= min_leaf), np.rint(gain * 10 ** trees.GAIN_DIGITS), 0)
        if len(held) and gain.max() > best:
            best, found = gain.max(), (number, held[gain.argmax()])
    return found


def _subtree(columns: list[np.ndarray], ordered: list[bool], labels: np.ndarray, classes: int, impurity,
             min_leaf: int) -> Iterator[tuple]:
    """Number, depth, question, numbers of the nodes below (yes, no) and class counts of each node, the first one being 0."""
    stack, numbered = [(0, 0, np.arange(len(labels)))], 1
    while stack:
        node, depth, rows = stack.pop()
        counts = np.bincount(labels[rows], minlength=classes).astype(float)
        values = [c[rows] for c in columns]
        question = None if counts.max() == len(rows) else _best_question(values, ordered, labels[rows], counts, impurity, min_leaf)
        if question is None:
            yield node, depth, None, None, counts
            continue
        feature, value = question
        yes = values[feature] >= value if ordered[feature] else values[feature] == value
        yield node, depth, question, (numbered, numbered + 1), counts
        stack += [(numbered, depth + 1, rows[yes]), (numbered + 1, depth + 1, rows[~yes])]
        numbered += 2


def grow_full_tree(rows: DataFrame, features: Sequence[str] = trees.TREE_FEATURES, label: str = "target",
                   classes: Sequence[int] = trees.CLASSES, criterion: str = "gini", min_leaf: int = 1,
                   task_rows: int = TASK_ROWS) -> DataFrame:
    """Grow a tree until no question gains anything, and return its nodes.

    Rows whose label is not one of ``classes`` are left out; NULL and NaN answer every question with no. An empty
    table gives no nodes. Columns: node_id, depth, is_leaf, feature, op, value_str, value_num, yes_id, no_id, n and
    ``n_{c}`` for each class ``c``. The root has the smallest node_id.
    """
    spark, features, classes = rows.sparkSession, list(features), list(classes)
    types = {f.name: f.dataType for f in rows.schema.fields}
    ordered = [not isinstance(types[f], StringType) for f in features]
    in_spark, in_task = CRITERIA[criterion]
    # A subtree of n rows has fewer than 2n nodes, so each large node or subtree owns a range of ids.
    width = 2 * task_rows
    schema = f"node_id bigint, depth int, is_leaf boolean, {_QUESTION}, n bigint" + "".join(f", n_{c} bigint" for c in classes)

    def finish(part: pd.DataFrame) -> pd.DataFrame:
        first, above = int(part["node"].iloc[0]) * width, int(part["depth"].iloc[0])
        columns, names = [], []
        for f, by_size in zip(features, ordered):
            if by_size:
                columns.append(part[f].to_numpy(float, na_value=np.nan))
                names.append(None)
            else:
                codes, held = pd.factorize(part[f], sort=True)
                columns.append(np.where(codes < 0, np.nan, codes))
                names.append(held)
        labels = np.searchsorted(np.sort(classes), part[label].to_numpy())
        out = []
        for node, depth, question, below, counts in _subtree(columns, ordered, labels, len(classes), in_task, min_leaf):
            asked: tuple = (None,) * 6
            if question:
                number, value = question
                answer = (">=", None, float(value)) if ordered[number] else ("==", names[number][int(value)], None)
                asked = (features[number], *answer, first + below[0], first + below[1])
            by_class = dict(zip(sorted(classes), counts.astype(int).tolist()))
            out.append((first + node, above + depth, question is None, *asked, int(counts.sum()), *(by_class[c] for c in classes)))
        return pd.DataFrame(out, columns=["node_id", "depth", "is_leaf", "feature", "op", "value_str", "value_num", "yes_id", "no_id", "n",
                                          *(f"n_{c}" for c in classes)]).astype({"yes_id": "Int64", "no_id": "Int64"})

    cleared = [F.nanvl(F.col(f).cast("double"), F.lit(None).cast("double")).alias(f) if s else F.col(f) for f, s in zip(features, ordered)]
    level = rows.where(F.col(label).isin(classes)).select(F.lit(1).cast("bigint").alias("node"), F.col(label).cast("int").alias(label), *cleared)
    top, small, depth, numbered = [], [], 0, 2
    while True:
        level = persist_result(spark, level, "tree-rows")
        # At most one entry for each ``task_rows`` rows.
        large = level.groupBy("node").count().where(F.col("count") > task_rows).select("node").collect()
        marked = F.broadcast(spark.createDataFrame(large, "node bigint"))
        small.append(level.join(marked, "node", "left_anti").withColumn("depth", F.lit(depth)))
        if not large:
            break
        level, questions = level.join(marked, "node"), []
        for r in trees.nodes_with_best(level, ["node"], features, label, in_spark, F.lit(min_leaf), classes).collect():
            splits = r.gain is not None and r.gain > 0
            asked = (r.feature, r.op, r.value_str, r.value_num) if splits else (None,) * 4
            if splits:
                questions.append((r.node, *asked, numbered, numbered + 1))
            below = (numbered * width, (numbered + 1) * width) if splits else (None, None)
            numbered += 2 * splits
            top.append((r.node * width, depth, not splits, *asked, *below, r.n, *(r[f"n_{c}"] for c in classes)))
        asked = F.broadcast(spark.createDataFrame(questions, f"node bigint, _{_QUESTION.replace(', ', ', _')}"))
        level = level.join(asked, "node").select(_next_node(features, ordered, "_").alias("node"), label, *features)
        depth += 1
    parts = small[0]
    for more in small[1:]:
        parts = parts.unionByName(more)
    return spark.createDataFrame(top, schema).unionByName(parts.groupBy("node").applyInPandas(finish, schema))


def _next_node(features: Sequence[str], ordered: Sequence[bool], prefix: str):
    """The node that a row's answer leads to; missing values answer no."""
    text, number = F.lit(None).cast("string"), F.lit(None).cast("double")
    for f, by_size in zip(features, ordered):
        asked = F.col(f"{prefix}feature") == f
        if by_size:
            number = F.when(asked, F.nanvl(F.col(f).cast("double"), F.lit(None).cast("double"))).otherwise(number)
        else:
            text = F.when(asked, F.col(f)).otherwise(text)
    yes = F.coalesce(text == F.col(f"{prefix}value_str"), number >= F.col(f"{prefix}value_num"), F.lit(False))
    return F.when(yes, F.col(f"{prefix}yes_id")).otherwise(F.col(f"{prefix}no_id"))


def _leaves_by_join(df: DataFrame, nodes: DataFrame, features: Sequence[str], ordered: Sequence[bool]) -> DataFrame:
    root, deepest = nodes.agg(F.min("node_id"), F.max("depth")).first()
    scored = df.withColumn("leaf_id", F.lit(root).cast("bigint"))
    for depth in range(deepest or 0):
        asked = nodes.where((F.col("depth") == depth) & ~F.col("is_leaf")).select(
            F.col("node_id").alias("leaf_id"), *[F.col(c).alias(f"_{c}") for c in ("feature", "value_str", "value_num", "yes_id", "no_id")])
        below = F.when(F.col("_feature").isNull(), F.col("leaf_id")).otherwise(_next_node(features, ordered, "_"))
        scored = scored.join(asked, "leaf_id", "left").select(*df.columns, below.alias("leaf_id"))
        if depth % LEVELS_PER_TABLE == LEVELS_PER_TABLE - 1:
            scored = persist_result(df.sparkSession, scored, "tree-scores")
    return scored


def _leaves_in_batches(df: DataFrame, nodes: DataFrame, features: Sequence[str], ordered: Sequence[bool]) -> DataFrame:
    tree = nodes.select("node_id", "feature", "value_str", "value_num", "yes_id", "no_id").toPandas().sort_values("node_id")
    ids, inner = tree["node_id"].to_numpy(), tree["feature"].notna().to_numpy()
    below = [np.searchsorted(ids, tree[c].fillna(0).to_numpy(np.int64)) for c in ("no_id", "yes_id")]
    feature = np.where(inner, tree["feature"].map({f: i for i, f in enumerate(features)}).fillna(-1), -1).astype(int)
    shared = df.sparkSession.sparkContext.broadcast((ids, feature, tree["value_str"].to_numpy(object), tree["value_num"].to_numpy(float), *below))

    def leaf(*columns: pd.Series) -> pd.Series:
        ids, feature, text, number, no, yes = shared.value
        values = [c.to_numpy(float, na_value=np.nan) if s else c.to_numpy(object) for c, s in zip(columns, ordered)]
        at, moving = np.zeros(len(columns[0]), np.int64), np.arange(len(columns[0]))
        while len(moving := moving[feature[at[moving]] >= 0]):
            asked, here = feature[at[moving]], at[moving]
            for f, (held, by_size) in enumerate(zip(values, ordered)):
                rows, node = moving[asked == f], here[asked == f]
                answer = held[rows] >= number[node] if by_size else held[rows] == text[node]
                at[rows] = np.where(answer.astype(bool), yes[node], no[node])
        return pd.Series(ids[at])

    inputs = [F.col(f).cast("double") if s else F.col(f) for f, s in zip(features, ordered)]
    return df.withColumn("leaf_id", F.pandas_udf(leaf, "bigint")(*inputs))


def score_with_full_tree(df: DataFrame, nodes: DataFrame, classes: Sequence[int] = trees.CLASSES,
                         broadcast_nodes: int = BROADCAST_NODES) -> DataFrame:
    """``df`` with the ``leaf_id`` of each row, the most frequent class of the leaf as ``label`` (ties to the first of
    ``classes``), and ``shares``, the share of each class among the leaf's rows.

    ``nodes`` should be a written table, since it is read several times. A tree without nodes gives NULLs.
    """
    features = sorted(r.feature for r in nodes.where("NOT is_leaf").select("feature").distinct().collect())
    ordered = [not isinstance(df.schema[f].dataType, StringType) for f in features]
    leaves_of = _leaves_in_batches if features and nodes.count() <= broadcast_nodes else _leaves_by_join
    counts = [F.col(f"n_{c}") for c in classes]
    first = F.array_position(F.array(*counts), F.greatest(*counts)).cast("int")
    leaves = nodes.where("is_leaf").select(F.col("node_id").alias("leaf_id"), F.get(F.array(*[F.lit(c) for c in classes]), first - 1).alias("label"),
                                           F.array(*[c / F.col("n") for c in counts]).alias("shares"))
    return leaves_of(df, nodes, features, ordered).join(leaves, "leaf_id", "left").select(*df.columns, "leaf_id", "label", "shares")
