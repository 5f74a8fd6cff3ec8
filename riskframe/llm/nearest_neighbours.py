"""Nearest vectors by cosine, found with multi-probe p-stable hashing.

Vectors of length 1 are projected on random normal directions, and the projections are cut into
intervals; vectors with the same intervals share a bucket. A query visits its own bucket and those that change
an interval or more by one, in the order in which they are expected to hold neighbours. Candidates of all
tables are ranked by their exact cosine.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TABLES = 14
DIRECTIONS = 6
#: Width of an interval, where projections have standard deviation 1.
WIDTH = 1.3
PROBES = 100
#: Expected rows of the index, and of queries, that one task holds.
INDEX_ROWS = 20_000
QUERY_ROWS = 10_000
#: All ways to change the intervals by -1, 0 or 1.
_CHANGES = np.array(list(product((0, -1, 1), repeat=DIRECTIONS)))
_CHOICES = (_CHANGES[:, :, None] == np.array((0, -1, 1))).reshape(len(_CHANGES), -1).T.astype(np.float32)
_PLACES = np.int64(1024) ** np.arange(DIRECTIONS)


def usable(vector: str) -> Column:
    """Whether a vector is there, has no NULL or non-finite component, and isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class HashedVectors:
    """Hash tables over the rows of a matrix of vectors with length 1."""

    def __init__(self, vectors: np.ndarray, seed: int = 0):
        self.rng = np.random.default_rng(seed)
        self.tables = []
        for _ in range(TABLES):
            directions = self.rng.normal(size=(vectors.shape[1], DIRECTIONS))
            shift = self.rng.uniform(0, WIDTH, DIRECTIONS)
            codes = np.floor((vectors @ directions + shift) / WIDTH).astype(np.int64) @ _PLACES
            self.tables.append((directions, shift, *np.unique(codes, return_inverse=True)))

    def candidates(self, queries: np.ndarray) -> np.ndarray:
        """For each query (rows) whether each vector (columns) is in a visited bucket."""
        found = np.zeros((len(queries), len(self.tables[0][3])), bool)
        for directions, shift, buckets, bucket in self.tables:
            place = (queries @ directions + shift) / WIDTH
            own = np.floor(place)
            low = place - own
            # The squared distance to the changed interval ranks the chance to find a neighbour there.
            costs = np.stack([np.zeros_like(low), low ** 2, (1 - low) ** 2], axis=2).reshape(len(queries), -1)
            order = np.argpartition(costs.astype(np.float32) @ _CHOICES, PROBES, axis=1)[:, :PROBES]
            codes = (own.astype(np.int64) @ _PLACES)[:, None] + (_CHANGES @ _PLACES)[order]
            at = np.minimum(np.searchsorted(buckets, codes), len(buckets) - 1)
            visited = np.zeros((len(queries), len(buckets)), bool)
            rows, columns = np.nonzero(buckets[at] == codes)
            visited[rows, at[rows, columns]] = True
            found |= visited[:, bucket]
        return found


def _search(rows: pd.DataFrame, count: int) -> pd.DataFrame:
    """The ``count`` best candidates within one group of index rows for each of its queries."""
    columns = ["query_id", "query_row", "vec_id", "score"]
    index, queries = rows[~rows["query"]].drop_duplicates(["vec_id", "row"]), rows[rows["query"]].drop_duplicates(["vec_id", "row"])
    results = []
    for size in sorted(set(index["embedding"].map(len)) & set(queries["embedding"].map(len))):
        own, asked = (x[x["embedding"].map(len) == size].sort_values(["vec_id", "row"]) for x in (index, queries))
        vectors, wanted = (np.stack(x["embedding"].values).astype(np.float64) for x in (own, asked))
        norms, lengths = np.sqrt((vectors * vectors).sum(axis=1)), np.sqrt((wanted * wanted).sum(axis=1))
        tables, ids, unit = HashedVectors(vectors / norms[:, None]), own["vec_id"].values, wanted / lengths[:, None]
        for first in range(0, len(asked), 64):
            for i, found in enumerate(tables.candidates(unit[first:first + 64]), first):
                query = asked["vec_id"].values[i]
                near = np.flatnonzero(found & (ids != query))
                if len(near) < count:  # too few to choose from, so all are candidates
                    near = np.flatnonzero(ids != query)
                score = (vectors[near] * wanted[i]).sum(axis=1) / (norms[near] * lengths[i])
                best = np.lexsort((ids[near], -score))[:count]
                results.append(pd.DataFrame({"query_id": query, "query_row": asked["row"].values[i], "vec_id": ids[near][best], "score": score[best]}))
    return pd.concat(results) if results else pd.DataFrame(columns=columns)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``queries`` its nearest rows of ``vectors`` (both ``vec_id, embedding``).

    Every vector is indexed, in groups with hash tables of their own; every query visits all groups, in blocks. Score is the
    cosine of the original vectors in double precision, ties go to the smaller vec_id. Rows with the query's own vec_id are
    no candidates. Repeated rows count once, vectors that aren't usable and rows without vec_id take no part, and
    vectors are compared with those of the same size only.
    """
    def prepared(df: DataFrame) -> DataFrame:
        return df.where(usable("embedding") & F.col("vec_id").isNotNull()).select(
            F.col("vec_id").cast("long"), "embedding", F.xxhash64("embedding").alias("row"))

    index, asked = prepared(vectors), prepared(queries)
    groups, blocks = max(1, round(index.count() / INDEX_ROWS)), max(1, round(asked.count() / QUERY_ROWS))

    def dealt(df: DataFrame, query: bool) -> DataFrame:
        own, other = F.pmod(F.xxhash64("vec_id"), F.lit(blocks if query else groups)), F.explode(F.sequence(F.lit(0), F.lit((groups if query else blocks) - 1)))
        return df.select("*", F.lit(query).alias("query"), own.cast("int").alias("own"), other.alias("other")).select(
            "vec_id", "embedding", "row", "query", *([F.col("other").alias("part"), F.col("own").alias("block")] if query
                                                     else [F.col("own").alias("part"), F.col("other").alias("block")]))

    found = dealt(index, False).unionByName(dealt(asked, True)).groupBy("part", "block").applyInPandas(
        lambda rows: _search(rows, count), "query_id long, query_row long, vec_id long, score double")
    order = Window.partitionBy("query_id", "query_row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every vector whose vec_id is divisible by 50."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
