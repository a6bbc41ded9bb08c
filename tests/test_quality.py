"""Rule sets: NULL verdicts, rules with OR, the fail gate, and the split law."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gavel.operators.quality import (RuleViolation, quarantine_rows, rule_report, ruleset_filter,
                                     ruleset_gate)
from gavel.plans.model import BUYER_RULES


def test_null_verdict_is_a_violation(spark):
    df = spark.createDataFrame([(None,), (1,), (-1,)], "v int")
    rules = {"positive": "v > 0"}
    assert [r.v for r in ruleset_filter(df, rules).collect()] == [1]
    assert sorted(r.v for r in quarantine_rows(df, rules).collect() if r.v is not None) == [-1]
    assert quarantine_rows(df, rules).count() == 2


def test_rule_with_or_binds_within_its_rule(spark):
    df = spark.createDataFrame([(True, True, False)], "a boolean, b boolean, c boolean")
    rules = {"ab": "a OR b", "c": "c"}
    assert ruleset_filter(df, rules).count() == 0
    assert quarantine_rows(df, rules).count() == 1


def test_gate_raises_naming_the_rule(spark):
    df = spark.createDataFrame([("1", None), ("x", "7 day sale")], "salesid string, sales_type string")
    with pytest.raises(RuleViolation, match="valid_sales_type") as err:
        ruleset_gate(df, {"valid_sales_type": F.col("sales_type").isNotNull()})
    assert err.value.counts == {"valid_sales_type": 1}
    assert ruleset_gate(df, {}).count() == 2


def test_buyer_email_rule(spark):
    rows = [("1", "a", "u", "@"), ("2", "b", "v", "ann.example.com"), ("3", "c", "w", None), ("4", "d", "x", " A@B ")]
    df = spark.createDataFrame(rows, "id string, name string, username string, email string")
    assert sorted(r.id for r in ruleset_filter(df, BUYER_RULES).collect()) == ["1", "4"]
    report = {r.rule: (r.passed, r.failed) for r in rule_report(df, BUYER_RULES).collect()}
    assert report == {"valid_id": (4, 0), "valid_name": (4, 0), "valid_username": (4, 0), "valid_email": (2, 2)}


values = st.one_of(st.none(), st.sampled_from(["", " ", "@", "a@b", "x", "NULL"]))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(values, values, values, values), max_size=12))
def test_filter_and_quarantine_split_any_input(spark, rows):
    df = spark.createDataFrame(rows, "id string, name string, username string, email string")
    kept = [tuple(r) for r in ruleset_filter(df, BUYER_RULES).collect()]
    set_aside = [tuple(r) for r in quarantine_rows(df, BUYER_RULES).collect()]
    assert sorted(kept + set_aside, key=_null_safe) == sorted(rows, key=_null_safe)


def _null_safe(row):
    return tuple((v is None, v or "") for v in row)
