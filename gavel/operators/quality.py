"""Named data-quality rules and the four things a pipeline does with them.

A rule set is an ordered mapping from rule name to a predicate, given either as
SQL text (parsed with ``F.expr``) or as a Column. Each rule is evaluated on its own
and a NULL verdict counts as a violation, so rules combine safely whatever they
contain (an ``OR`` inside one rule cannot bind to its neighbour).

* :func:`rule_filter` / :func:`ruleset_filter` keep the rows that pass (drop action).
* :func:`quarantine_rows` keeps the rows that break at least one rule.
* :func:`ruleset_gate` fails the run if any row breaks any rule (fail action).
* :func:`rule_report` counts passes and failures per rule (report action).

Filters and quarantine are complementary: for any input they split it exactly.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = str | Column
RuleSet = Mapping[str, Rule]


class RuleViolation(RuntimeError):
    """Raised by a fail-the-run rule set; ``counts`` maps each broken rule to its failing rows."""

    def __init__(self, counts: Mapping[str, int]):
        self.counts = dict(counts)
        broken = ", ".join(f"{name} ({n} rows)" for name, n in self.counts.items())
        super().__init__(f"data-quality gate failed: {broken}")


def verdict(rule: Rule) -> Column:
    """Boolean Column of one rule, with NULL read as a violation."""
    c = F.expr(rule) if isinstance(rule, str) else rule
    return F.coalesce(c, F.lit(False))


def all_hold(rules: RuleSet) -> Column:
    """True when every rule holds; an empty rule set holds for every row."""
    return reduce(lambda a, b: a & b, (verdict(r) for r in rules.values()), F.lit(True))


def rule_filter(df: DataFrame, name: str, rule: Rule) -> DataFrame:
    """Keep the rows that satisfy one named rule."""
    return df.filter(verdict(rule))


def ruleset_filter(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Keep the rows that satisfy every rule of the set."""
    return df.filter(all_hold(rules))


def quarantine_rows(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Keep, unchanged and without a reason column, the rows that break at least one rule."""
    return df.filter(~all_hold(rules))


def failure_counts(df: DataFrame, rules: RuleSet) -> dict[str, int]:
    """Failing rows per rule, from one aggregate pass (partial counts are combined map-side)."""
    if not rules:
        return {}
    row = df.agg(*[F.count_if(~verdict(r)).alias(name) for name, r in rules.items()]).first()
    return {name: int(row[name]) for name in rules}


def ruleset_gate(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Return ``df`` unchanged if no row breaks a rule; otherwise raise :class:`RuleViolation`.

    The check is an explicit aggregate run at once, so it cannot be pruned away by
    the optimizer, and it runs before anything downstream is written.
    """
    broken = {name: n for name, n in failure_counts(df, rules).items() if n > 0}
    if broken:
        raise RuleViolation(broken)
    return df


def rule_report(df: DataFrame, rules: RuleSet) -> DataFrame:
    """One row per rule: ``rule``, ``passed``, ``failed``; passed + failed is the row count.

    All rules are counted in a single scan; the one-row result is unpivoted by Spark.
    """
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(~verdict(r)).alias(f"_f{i}") for i, r in enumerate(rules.values())],
    )
    stack = F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.lit(i).alias("pos"), F.col(f"_f{i}").alias("failed"))
        for i, name in enumerate(rules)
    ]))
    return (counts.select(F.col("_rows"), stack.alias("r"))
            .select(F.col("r.rule").alias("rule"),
                    (F.col("_rows") - F.col("r.failed")).alias("passed"),
                    F.col("r.failed").alias("failed")))
