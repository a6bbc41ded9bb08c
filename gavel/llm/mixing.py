"""Mixing a corpus to target weights for domains, their languages and their sources.

The token budget flows down the tree. Siblings share their parent's budget by weight; what one
cannot fill, because its documents run out, goes to its siblings. Only what a whole subtree
cannot fill reaches the siblings of its ancestor. Each leaf then reads its documents in seeded
order, epoch after epoch, up to its budget.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.operators.running import running_totals
from gavel.sources.staging import staged

LEVELS = ("domain", "lang", "source")
UNLABELLED = "(none)"


def count_words(text: Column) -> Column:
    """Words of ``text`` between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def _weight(label: str, weights: Mapping[str, float]) -> Column:
    out = F.lit(1.0)
    for name, w in weights.items():
        out = F.when(F.col(label) == name, F.lit(float(w))).otherwise(out)
    return out


def share_budget(nodes: DataFrame, parents: list[str], label: str) -> DataFrame:
    """Divide each parent's ``budget`` among its nodes by ``weight``, none above its ``capacity``.

    Returns ``nodes`` with ``budget`` replaced by the node's own. Nodes that fill up first come
    first; the level that the others reach is the highest that any node would have set.
    """
    siblings = Window.partitionBy(*parents) if parents else Window.partitionBy(F.lit(0))
    ordered = siblings.orderBy(F.col("capacity") / F.col("weight"), label)
    filled = F.coalesce(F.sum("capacity").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(ordered.rowsBetween(0, Window.unboundedFollowing))
    return (nodes.where("weight > 0").withColumn("level", (F.col("budget") - filled) / open_weight)
            .withColumn("level", F.max("level").over(siblings))
            .withColumn("budget", F.greatest(F.lit(0.0), F.least("capacity", F.col("weight") * F.col("level")))).drop("level"))


def leaf_budgets(leaves: DataFrame, weights: Mapping[str, Mapping[str, float]], budget: float) -> DataFrame:
    """``leaves`` (one column per level, capacity) with the ``budget`` of each; those below a weight of 0 are left out."""
    for label in LEVELS:
        leaves = leaves.where(_weight(label, weights.get(label, {})) > 0)
    above = leaves
    for depth, label in enumerate(LEVELS):
        parents, path = list(LEVELS[:depth]), list(LEVELS[:depth + 1])
        nodes = leaves.groupBy(*path).agg(F.sum("capacity").alias("capacity")).withColumn("weight", _weight(label, weights.get(label, {})))
        joined = nodes.join(above.select(*parents, "budget"), parents) if parents else nodes.withColumn("budget", F.lit(float(budget)))
        above = share_budget(joined, parents, label)
    return above.select(*LEVELS, "budget")


def mix_documents(docs: DataFrame, domain: Column, weights: Mapping[str, Mapping[str, float]], *, share: float = 1.0,
                  max_epochs: int = 4, seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Choose documents so that their words match the target weights.

    ``weights`` maps ``domain``, ``lang`` and ``source`` to the weights of their labels among
    siblings; a label without one has 1, a weight of 0 leaves it out. The budget is ``share`` of
    all words; no document is read more than ``max_epochs`` times. Returns ``id_col``, the three
    labels, ``n_words`` and ``epoch`` (from 1), one row per reading. The last epoch of a leaf
    holds whole documents only: in that epoch's seeded order up to the first that what is left of
    its budget cannot hold, not counting those longer than all of it, then the shortest of the
    others. So no document stays out that would still fit. NULL labels form a leaf of their own; a NULL text has no words. ``docs`` needs the
    columns ``lang`` and ``source``; others are not read.
    """
    rows = staged(docs.select(F.col(id_col).alias("id"), count_words(F.col(text_col)).alias("n_words"),
                              *(F.coalesce(c.cast("string"), F.lit(UNLABELLED)).alias(n)
                                for n, c in zip(LEVELS, (domain, F.col("lang"), F.col("source"))))), "mixture")
    leaves = staged(rows.groupBy(*LEVELS).agg(F.sum("n_words").alias("words"))
                    .withColumn("capacity", (F.col("words") * max_epochs).cast("double")), "leaves")
    total = leaves.agg(F.sum("words")).first()[0] or 0
    plan = (leaves.join(leaf_budgets(leaves, weights, total * share), [*LEVELS]).where("words > 0")
            .withColumn("budget", F.floor(F.col("budget") + 1e-6))
            .select(*LEVELS, F.floor(F.col("budget") / F.col("words")).cast("int").alias("full"),
                    (F.col("budget") % F.col("words")).alias("rest")))
    planned = rows.join(plan, [*LEVELS])
    whole = (planned.where("full > 0").withColumn("epoch", F.explode(F.sequence(F.lit(1), "full"))))
    order = F.xxhash64(F.lit(seed), F.col("full") + 1, F.col("id"))
    placed = staged(running_totals(planned.where("rest > 0 and n_words <= rest").withColumn("place", order), [*LEVELS],
                                   [F.col("place"), F.col("id")], {"start": "n_words"}), "last-epoch")
    fits = F.col("start") + F.col("n_words") <= F.col("rest")
    unspent = staged(placed.groupBy(*LEVELS).agg((F.max("rest") - F.sum(F.when(fits, F.col("n_words")).otherwise(0))).alias("unspent")), "unspent")
    others = placed.where(~fits).drop("start", "row_number").join(unspent, [*LEVELS]).where("n_words <= unspent")
    filling = (running_totals(others, [*LEVELS], [F.col("n_words"), F.col("place"), F.col("id")], {"start": "n_words"})
               .where("start + n_words <= unspent").drop("unspent"))
    last = placed.where(fits).unionByName(filling).withColumn("epoch", F.col("full") + 1)
    out = ["id", *LEVELS, "n_words", "epoch"]
    return whole.select(*out).unionByName(last.select(*out)).withColumnRenamed("id", id_col)
