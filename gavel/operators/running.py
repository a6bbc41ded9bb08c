"""Running totals, running maxima and following rows in a given order, for keys of any size.

A window with ``PARTITION BY key ORDER BY ...`` puts every row of a key in one task.
:func:`running_totals` cuts the ordered rows into ranges instead: each task scans its own
range, and only the results of keys that cross a boundary between ranges are carried on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.session import checkpoint_dir

_PART, _POS, _NEXT, _CARRY = "__part", "__pos", "__next", "__carry_"


def running_totals(df: DataFrame, keys: list[str], order: list[Column], sums: dict[str, str],
                   row_number: str = "row_number", maxima: dict[str, str] | None = None,
                   following: dict[str, str] | None = None) -> DataFrame:
    """``df`` with, per key, each row's number from 1 and the totals of the rows before it.

    Each of these maps a new column to the column it is made from:

    * ``sums``: the total of the rows before (NULL counts as 0, the first row has 0).
    * ``maxima``: the greatest value of the rows before (NULL if they have none).
    * ``following``: the value of the next row (NULL for the last).

    ``order`` must order a key's rows totally for a repeatable result; NULL keys form a key of
    their own. With no ``keys`` all rows form one sequence. The rows are written once to the
    session's checkpoint folder, so pass only the columns that are needed.
    """
    maxima, following = maxima or {}, following or {}
    checkpoint_dir(df.sparkSession)
    ranges = [*(F.col(k) for k in keys), *order]
    placed = (df.repartitionByRange(*ranges).sortWithinPartitions(*ranges)
              .withColumns({_PART: F.spark_partition_id(), _POS: F.monotonically_increasing_id()})
              .checkpoint())
    in_range = Window.partitionBy(_PART, *keys).orderBy(_POS)
    before = in_range.rowsBetween(Window.unboundedPreceding, -1)
    totals = {row_number: F.lit(1), **{name: F.col(c) for name, c in sums.items()}}
    next_row = F.struct(*(F.col(c).alias(name) for name, c in following.items()))
    scanned = {name: F.coalesce(F.sum(c).over(before), F.lit(0)) for name, c in totals.items()}
    scanned |= {name: F.max(c).over(before) for name, c in maxima.items()}
    if following:
        scanned[_NEXT] = F.lead(next_row).over(in_range)
    local = placed.withColumns(scanned)

    # One row per range and key at most; only the first and last key of a range can have others.
    whole = {name: F.sum(c) for name, c in totals.items()} | {name: F.max(c) for name, c in maxima.items()}
    if following:
        whole[_NEXT] = F.min_by(next_row, _POS)
    parts = placed.groupBy(_PART, *keys).agg(*(c.alias(_CARRY + name) for name, c in whole.items()))
    ends = (placed.groupBy(_PART).agg(F.min(_POS).alias("__lo"), F.max(_POS).alias("__hi")))
    edge = (placed.join(F.broadcast(ends), _PART).where(F.col(_POS).isin(F.col("__lo"), F.col("__hi")))
            .select(_PART, *keys).distinct())
    same = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in [_PART, *keys]]
    crossing = parts.alias("a").join(F.broadcast(edge).alias("b"), _all(same), "left_semi")
    by_range = Window.partitionBy(*keys).orderBy(_PART)
    earlier = by_range.rowsBetween(Window.unboundedPreceding, -1)
    carried = {name: F.coalesce(F.sum(_CARRY + name).over(earlier), F.lit(0)) for name in totals}
    carried |= {name: F.max(_CARRY + name).over(earlier) for name in maxima}
    if following:
        carried[_NEXT] = F.lead(_CARRY + _NEXT).over(by_range)
    carry = crossing.select(_PART, *keys, *(c.alias(_CARRY + name) for name, c in carried.items()))
    joined = local.alias("a").join(F.broadcast(carry).alias("b"), _all(same), "left")
    full = {name: F.col(f"a.{name}") + F.coalesce(F.col(f"b.{_CARRY}{name}"), F.lit(0)) for name in totals}
    full[row_number] = full[row_number] + 1
    full |= {name: F.greatest(F.col(f"a.{name}"), F.col(f"b.{_CARRY}{name}")) for name in maxima}
    full |= {name: F.coalesce(F.col(f"a.{_NEXT}"), F.col(f"b.{_CARRY}{_NEXT}"))[name] for name in following}
    return joined.select(*(F.col(f"a.`{c}`") for c in df.columns), *(c.alias(n) for n, c in full.items()))


def _all(conditions: list[Column]) -> Column:
    out = conditions[0]
    for c in conditions[1:]:
        out = out & c
    return out
