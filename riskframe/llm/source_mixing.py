"""Mixing documents so that the sources get chosen shares of all words.

Whether a document gets a last extra copy depends only on the hash of its id and text. Histograms of
words by source and hash range show at which hash the budget of a source is spent; only the range
that crosses the budget is looked at more closely, so nothing is ever sorted. Long documents are settled first, and
what they leave over or exceed is made good with shorter ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..plans.output import persist_result

#: Weights of the sources in code point order, repeated as often as needed; NULL comes last.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
#: Smallest number of words in each class of documents, long ones first.
LENGTH_CLASSES = (2048, 128, 1)
#: Bits of the 63-bit hash that are left out, from the coarsest histogram to single hashes.
HASH_SHIFTS = (51, 39, 27, 15, 3, 0)


def word_count(text: str = "text") -> Column:
    """Runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _hash() -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)


def source_targets(sizes: dict[str | None, int], weights=SOURCE_WEIGHTS, most_copies: float = MOST_COPIES) -> dict[str | None, float]:
    """Words for each source: shares by weight, none above ``most_copies`` times what the source has."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, free = {}, set(order)
    while free:
        left = sum(sizes.values()) - sum(targets.values())
        shares = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        full = {s for s in free if shares[s] >= most_copies * sizes[s]}
        if not full:
            return targets | shares
        targets |= {s: float(most_copies * sizes[s]) for s in full}
        free -= full
    return targets


def _cuts(spark: SparkSession, sized: DataFrame, budgets: dict[str | None, float]) -> dict[str | None, tuple[int, int]]:
    """For each source the largest hash that is taken, and the words taken up to it."""
    state = {s: (0, max(b, 0.0), 0) for s, b in budgets.items()}  # hash range, words left for it, words before it
    cuts: dict[str | None, tuple[int, int]] = {}
    above = 63
    for shift in HASH_SHIFTS:
        frame = spark.createDataFrame([(s, p, r) for s, (p, r, _) in state.items()], "source string, range long, room double")
        inside = sized.join(F.broadcast(frame), sized["source"].eqNullSafe(frame["source"])).drop(frame["source"])
        inside = inside.where(F.shiftright("hash", above) == F.col("range")) if above < 63 else inside
        ranges = inside.groupBy("source", "room", F.shiftright("hash", shift).alias("range")).agg(
            F.sum("size").alias("size"), F.min("hash").alias("first"), F.max("hash").alias("last"))
        upto = F.sum("size").over(Window.partitionBy("source").orderBy("range"))
        crossing = ranges.withColumn("upto", upto).where("upto > room and upto - size <= room").collect()
        found = {r.source: r for r in crossing}
        following = {}
        for source, (_, room, before) in state.items():
            if (row := found.get(source)) is None:  # the budget covers the whole range
                cuts[source] = ((1 << 63) - 1, -1)
            elif row.first == row.last:
                taken = 2 * (room - (row.upto - row.size)) >= row.size
                cuts[source] = (row.first if taken else row.first - 1, before + row.upto - (0 if taken else row.size))
            else:
                following[source] = (row.range, room - (row.upto - row.size), before + row.upto - row.size)
        state, above = following, shift
        if not state:
            break
    return cuts


def mixing_plan(spark: SparkSession, docs: DataFrame, weights=SOURCE_WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """``source, source_size, target, copies, cuts``: for each source the copies that all of its documents get, and for each
    length class the largest hash that gets one more. One row for each source reaches the driver."""
    sized = persist_result(spark, docs.select("source", word_count().alias("size"), _hash().alias("hash")), "document-sizes")
    sizes = {r.source: r.size for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(sizes, weights, most_copies)
    copies = {s: int(targets[s] // sizes[s]) if sizes[s] else 0 for s in sizes}
    owed, cuts = dict.fromkeys(sizes, 0.0), {s: [] for s in sizes}
    for i, least in enumerate(LENGTH_CLASSES):
        own = sized.where(F.col("size") >= least) if not i else sized.where(F.col("size").between(least, LENGTH_CLASSES[i - 1] - 1))
        present = {r.source: r.size for r in own.groupBy("source").agg(F.sum("size").alias("size")).collect()}
        budgets = {s: n * (targets[s] / sizes[s] - copies[s]) + owed[s] for s, n in present.items()}
        # A source that gets the most copies of everything has no room for more.
        found = _cuts(spark, own, {s: b for s, b in budgets.items() if copies[s] < most_copies}) if present else {}
        for s in sizes:
            cut, taken = found.get(s, (-1, 0))
            cuts[s].append(cut)
            owed[s] = budgets.get(s, owed[s]) - (present[s] if taken < 0 else taken)
    return spark.createDataFrame([(s, sizes[s], float(targets[s]), copies[s], cuts[s]) for s in sizes],
                                 "source string, source_size long, target double, copies int, cuts array<long>")


def _copies(plan_copies: Column, cuts: Column, size: Column) -> Column:
    cut = F.lit(-1).cast("long")
    for i, least in reversed(list(enumerate(LENGTH_CLASSES))):
        cut = F.when(size >= least, cuts[i]).otherwise(cut)
    return plan_copies + (_hash() <= cut).cast("int")


def mix_sources(spark: SparkSession, docs: DataFrame, weights=SOURCE_WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for each row of ``docs(doc_id, text, source)``.

    ``taken`` is the document's words times its copies in the mix. Reruns give the same mix. Equal rows share their
    hash and so their copies; a text that is NULL or has no word counts 0; NULL is a source of its own.
    """
    plan = mixing_plan(spark, docs, weights, most_copies).withColumnRenamed("source", "plan_source")
    docs = docs.select("doc_id", "text", "source", word_count().alias("size"))
    # One row for each source, all of which have been on the driver.
    return docs.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("plan_source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _copies(F.col("copies"), F.col("cuts"), F.col("size"))).alias("taken"))


def mixed_documents(spark: SparkSession, docs: DataFrame, weights=SOURCE_WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """The rows of ``docs`` with all their columns, each as often as the mix has it."""
    plan = mixing_plan(spark, docs, weights, most_copies)
    plan = plan.select(F.col("source").alias("_source"), F.col("copies").alias("_copies"), F.col("cuts").alias("_cuts"))
    mixed = docs.join(F.broadcast(plan), docs["source"].eqNullSafe(plan["_source"]))
    times = _copies(F.col("_copies"), F.col("_cuts"), word_count())
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), times))).select(*docs.columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return mix_sources(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
