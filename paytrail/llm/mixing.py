"""Mixing documents to target weights over a tree of groups.

Each level of the tree (say domain, language, source) has target weights. The
token budget flows from the root to the leaves. A group that holds fewer
tokens than its share gives what is missing to its siblings in proportion to
their weights; only what no sibling can take goes back to the level above. A
leaf's budget is met by whole passes over its documents and a seeded,
pseudo-random prefix of one more pass.

Everything is DataFrame functions: budgets are windows over the small table
of groups, and prefixes are cut by a hash bound that is found in two steps
(sums over slices of the hash range, then the documents of one slice), so no
task ever orders a whole leaf.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytrail.llm.store import stored

#: Slices of the hash range within which a leaf's documents are counted first.
SLICES = 4096


def _weight(column: str, weights: Mapping[str, float]) -> Column:
    """A group's weight among its siblings: the given one, else 1."""
    return reduce(lambda rest, kv: F.when(F.col(column) == kv[0], float(kv[1])).otherwise(rest), weights.items(), F.lit(1.0))


def budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], share: float, passes: int) -> DataFrame:
    """Add `budget` to a table of leaves with their `tokens`.

    Within each group the children are ordered by how soon they run out
    (capacity for their weight). A child runs out if its capacity is below
    its share of what the children before it leave.
    """
    parents, above = None, []
    for depth in range(1, len(levels) + 1):
        path = list(levels[:depth])
        groups = leaves.groupBy(*path).agg(F.sum("tokens").cast("double").alias("held")).withColumn("capacity", F.col("held") * passes).withColumn("weight", _weight(path[-1], weights.get(path[-1], {})))
        groups = groups.withColumn("budget", F.sum("held").over(Window.partitionBy()) * share) if parents is None else groups.join(parents, above)
        order = Window.partitionBy(*above).orderBy(F.col("capacity") / F.col("weight"), path[-1])
        before = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        after = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        groups = groups.withColumn("level", (F.col("budget") - before) / after)
        # The first child that does not run out sets the level for all that follow.
        full = F.when(F.col("capacity") > F.col("level") * F.col("weight"), F.col("level"))
        level = F.first(full, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
        parents = groups.select(*path, F.when(level.isNull(), F.col("capacity")).otherwise(F.least("capacity", level * F.col("weight"))).alias("budget"))
        above = path
    return leaves.join(parents, above)


def mix(
    documents: DataFrame, levels: Mapping[str, Column], weights: Mapping[str, Mapping[str, float]], share: float = 0.9,
    passes: int = 2, seed: int = 0, tokens: Column | None = None,
) -> DataFrame:
    """Documents mixed to target weights, with `epoch` (from 1) and all their other columns.

    `levels` names the levels of the tree from the root down and gives each
    document's group there; null groups count as the group ''. `weights` are
    relative among siblings, 1 where none is given, and above 0. The budget
    is `share` of all tokens, and no document is used more than `passes`
    times. `tokens` is a document's size, by default a quarter of its UTF-8
    bytes, rounded up. A leaf's last pass stops before the document that
    would exceed its budget. Null and empty texts cost nothing and come with
    every pass their leaf begins. Repeated rows are drawn together; rows
    without doc_id are drawn like others.
    """
    names = [f"_level{i}" for i in range(len(levels))]
    size = F.coalesce((F.ceil(F.octet_length("text") / 4) if tokens is None else tokens).cast("bigint"), F.lit(0))
    placed = documents.withColumns({n: F.coalesce(c.cast("string"), F.lit("")) for n, c in zip(names, levels.values(), strict=True)} | {"_tokens": size})
    narrow = placed.select("doc_id", *names, "_tokens")
    leaves = stored(narrow.groupBy(*names).agg(F.sum("_tokens").alias("tokens")), "leaves")
    aims = dict(zip(names, (weights.get(n, {}) for n in levels), strict=True))
    budget = budgets(leaves, names, aims, share, passes)
    whole = F.when(F.col("tokens") > 0, F.least(F.lit(passes), F.floor(F.col("budget") / F.col("tokens") + 1e-9))).otherwise(1).cast("int")
    rest = F.when(F.col("tokens") > 0, F.col("budget") - whole * F.col("tokens")).otherwise(-1)
    plan = stored(budget.select(*names, whole.alias("whole"), rest.alias("rest")), "plan")

    place = F.xxhash64(F.lit(seed), F.col("whole") + 1, "doc_id")
    slice_of = F.shiftright(place, 52) + SLICES // 2
    drawn = narrow.join(plan, names).where(f"whole < {passes}").withColumns({"place": place, "slice": slice_of})
    slices = drawn.groupBy(*names, "slice").agg(F.sum("_tokens").alias("n"), F.max("rest").alias("rest"))
    upto = F.sum("n").over(Window.partitionBy(*names).orderBy("slice"))
    cut = stored(slices.withColumn("upto", upto).where("upto > rest").groupBy(*names).agg(F.min(F.struct("slice", (F.col("upto") - F.col("n")).alias("before"))).alias("cut")).select(*names, "cut.*"), "cut-slices")
    inside = drawn.join(cut, [*names, "slice"]).groupBy(*names, "place").agg(F.sum("_tokens").alias("n"), F.max(F.col("rest") - F.col("before")).alias("room"))
    used = F.sum("n").over(Window.partitionBy(*names).orderBy("place"))
    bounds = inside.withColumn("used", used).where("used > room").groupBy(*names).agg(F.min("place").alias("bound"))
    plan = stored(plan.join(bounds, names, "left").select(*names, F.col("whole").alias("_whole"), F.col("bound").alias("_bound")), "mix-plan")

    place = F.xxhash64(F.lit(seed), F.col("_whole") + 1, "doc_id")
    taken = F.col("_whole") + F.when((F.col("_whole") < passes) & (F.col("_bound").isNull() | (place < F.col("_bound"))), 1).otherwise(0)
    return (
        placed.join(plan, names).withColumn("_taken", taken).where("_taken > 0")
        .select(*[F.col(f"`{c}`") for c in documents.columns if c != "epoch"], F.explode(F.sequence(F.lit(1), F.col("_taken"))).alias("epoch"))
    )
