"""Column tests configured in a rules table, so new tests can be added without code changes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession

from deskmart.functions.expressions import array_of
from deskmart.functions.rules import check_status
from deskmart.operators.combine import derive
from deskmart.quality.column_tests import (
    ColumnTest,
    accepted_values,
    count_failures,
    not_null,
    unique,
)
from deskmart.sources.inputs import read_input


def apply_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one result per rule. A rule that cannot be applied is marked `invalid` and does not affect the rest.

    Rules are hand-written configuration and do not grow with the data, so they are collected to the
    driver and converted to the same column tests that can be declared in code.
    """
    column_types = dict(df.dtypes)
    tests = {
        rule.rule_id: test
        for rule in rules.collect()
        if (test := _rule_to_test(rule, column_types))
    }
    results = rules.select("rule_id", "column_name", "test_name")
    if tests:
        failures = count_failures(df, list(tests.values()))
        failures_by_rule = failures.selectExpr(
            f"bigint({array_of(tests)}[test_no]) AS rule_id", "failures"
        )
        results = results.join(failures_by_rule, "rule_id", "left")
    else:
        results = derive(results, failures="bigint(NULL)")
    return derive(
        results,
        status=f"if(failures IS NULL, 'invalid', {check_status('failures', 'fail')})",
    )


def declared_column_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the tests in the `column_rules` table to the raw tickets."""
    return apply_rules(
        read_input(spark, data_dir, "raw_tickets"),
        read_input(spark, data_dir, "column_rules"),
    )


def _rule_to_test(rule: Row, column_types: Mapping[str, str]) -> ColumnTest | None:
    match rule.test_name, column_types.get(rule.column_name):
        case "not_null", str():
            return not_null(rule.column_name)
        case "unique", str():
            return unique(rule.column_name)
        case "accepted_values", "string":
            return accepted_values(
                rule.column_name,
                [value for value in rule.accepted or () if value is not None],
            )
    return None
