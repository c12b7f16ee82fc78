"""Mixing a corpus to target weights over a tree of groups, such as form, language and source.

A token budget goes down the tree by weight.  A group that holds too little
text takes what it has; its siblings share the rest, and only what they cannot
take either goes to the groups next to their parent.  A group larger than its
budget gives the beginning of a seeded random order of its documents; a
smaller one is read again in further epochs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyspark.llm.tables import join_measured, read_table
from tallyspark.session import materialize

LONG_FORM_WORDS = 300
LEVELS = ("form", "lang", "source")
#: Weights by level and group; a group that is not named weighs 1.
WEIGHTS = {"form": {"long": 3.0, "short": 1.0}, "lang": {"en": 2.0}}
MAX_EPOCHS = 4
#: Size of the mix against that of the corpus.
TARGET_SHARE = 1.0
SEED = 20240

_WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(_WORD)), F.lit(0)).cast("long")


def allocate(
    leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], target: float
) -> DataFrame:
    """Add `budget` to the leaves (levels, capacity), at most `target` tokens together.

    One window per level finds the water level of each set of siblings: full
    groups are those with the least capacity for their weight.
    """
    if any(w <= 0 for level in weights.values() for w in level.values()):
        raise ValueError("weights must be positive")
    total = leaves.agg(F.coalesce(F.sum("capacity"), F.lit(0)).alias("capacity"))
    above = total.select(F.least(F.lit(float(target)), F.col("capacity").cast("double")).alias("budget"))
    for depth, level in enumerate(levels, 1):
        path, parents = list(levels[:depth]), list(levels[: depth - 1])
        weight = F.lit(1.0)
        for group, value in weights.get(level, {}).items():
            weight = F.when(F.col(level) == group, F.lit(float(value))).otherwise(weight)
        nodes = leaves.groupBy(path).agg(F.sum("capacity").cast("double").alias("capacity")).withColumn("weight", weight)
        nodes = nodes.join(above, parents) if parents else nodes.join(F.broadcast(above))  # the root is one row
        siblings = Window.partitionBy(parents or [F.lit(0)])
        ranked = siblings.orderBy(F.col("capacity") / F.col("weight"), level)
        smaller = ranked.rowsBetween(Window.unboundedPreceding, -1)
        left = F.col("budget") - F.coalesce(F.sum("capacity").over(smaller), F.lit(0.0))
        open_weight = F.sum("weight").over(ranked.rowsBetween(0, Window.unboundedFollowing))
        marked = nodes.withColumn("full", F.col("capacity") * open_weight <= F.col("weight") * left)
        taken = F.sum(F.when(F.col("full"), F.col("capacity")).otherwise(0.0)).over(siblings)
        shared = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(siblings)
        share = F.when(F.col("full"), F.col("capacity")).otherwise(
            F.greatest(F.col("budget") - taken, F.lit(0.0)) * F.col("weight") / F.when(shared > 0, shared)
        )
        above = marked.select(*path, share.alias("budget"))
    return leaves.join(above, list(levels))


def _order(epoch: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), epoch.cast("long"), F.col("doc_id"))


def _reached(sums: DataFrame, keys: list[str], part: str) -> DataFrame:
    """Per group, the part in which its `rest` is reached, with the tokens `before` it."""
    ahead = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    placed = sums.withColumn("before", F.col("before") + F.coalesce(F.sum("tokens").over(ahead), F.lit(0)))
    return placed.where("before < rest and before + tokens >= rest").select(*keys, part, "before")


def _cuts(sizes: DataFrame, budgets: DataFrame, levels: list[str], seed: int) -> DataFrame:
    """Per leaf, its full epochs and the last position taken from the next epoch's order.

    The order is cut in 256 bands of 256 slices.  Token sums find the band and
    then the slice in which the budget ends, and only that slice is sorted, so
    no leaf is gathered in one task.
    """
    epochs = F.floor(F.col("budget") / F.col("n_tokens"))
    leaves = budgets.select(
        *levels, epochs.alias("epochs"), (F.col("budget") - epochs * F.col("n_tokens")).alias("rest")
    )
    placed = join_measured(sizes, leaves, levels, "inner", 100).withColumn("at", _order(F.col("epochs"), seed))
    placed = placed.withColumn("band", F.shiftright("at", 56)).withColumn("slice", F.shiftright("at", 48))
    sums = placed.groupBy(*levels, "band", "slice").agg(F.sum("n_tokens").alias("tokens"), F.first("rest").alias("rest"))
    bands = sums.groupBy(*levels, "band").agg(F.sum("tokens").alias("tokens"), F.first("rest").alias("rest"), F.lit(0).alias("before"))
    slices = sums.join(_reached(bands, levels, "band"), [*levels, "band"])
    last = _reached(slices, [*levels, "band"], "slice").drop("band")
    inside = placed.join(last, [*levels, "slice"])
    running = Window.partitionBy(*levels, "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce(F.sum("n_tokens").over(running), F.lit(0))
    cut = inside.withColumn("start", start).where("start < rest").groupBy(*levels).agg(F.max("at").alias("cut"))
    return leaves.join(cut, levels, "left").select(*levels, "epochs", "cut")


def mix(
    documents: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[str, Mapping[str, float]],
    target_share: float = TARGET_SHARE,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """The rows of the mix: `row` (the document), the levels, n_tokens and epoch (from 1).

    levels maps the tree's levels, top first, to columns of `documents`; null
    and empty values are one group.  Tokens are words.  A leaf's budget is met
    to within its last document.  Documents without words are never chosen, and
    repeated rows, having the same place in the order, go in or out together.
    """
    names = list(levels)
    groups = [F.coalesce(column.cast("string"), F.lit("")).alias(name) for name, column in levels.items()]
    counted = documents.select(F.struct("*").alias("row"), "doc_id", *groups, count_words().alias("n_tokens"))
    counted = counted.where("n_tokens > 0")
    sizes = materialize(counted.drop("row"), "mix-sizes")
    leaves = materialize(sizes.groupBy(names).agg(F.sum("n_tokens").alias("n_tokens")), "mix-leaves")
    total = leaves.agg(F.sum("n_tokens")).first()[0] or 0
    capacities = leaves.withColumn("capacity", F.col("n_tokens") * max_epochs)
    budgets = materialize(allocate(capacities, names, weights, total * target_share), "mix-budgets")
    cuts = materialize(_cuts(sizes, budgets, names, seed), "mix-cuts")
    taken = F.col("epochs") + F.when(_order(F.col("epochs"), seed) <= F.col("cut"), 1).otherwise(0)
    chosen = join_measured(counted, cuts, names, "inner", 100).withColumn("times", taken.cast("int")).where("times > 0")
    return chosen.select("row", "doc_id", *names, "n_tokens", F.explode(F.sequence(F.lit(1), "times")).alias("epoch"))


def form_language_source() -> dict[str, Column]:
    """The default tree: long or short form, then language, then source."""
    form = F.when(count_words() >= LONG_FORM_WORDS, "long").otherwise("short")
    return {"form": form, "lang": F.col("lang"), "source": F.col("source")}


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix: which documents it holds, and in which epochs."""
    documents = read_table(spark, tables_dir, "documents")
    return mix(documents, form_language_source(), WEIGHTS).select("doc_id", "epoch", *LEVELS, "n_tokens")
