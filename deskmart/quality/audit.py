"""Audit the stored tables of a published warehouse for missing, duplicated or modified rows."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from deskmart.functions import rules
from deskmart.functions.expressions import ROWS, literal
from deskmart.functions.ratios import total
from deskmart.marts.measures import HAS_GROUP, meets_min_group_size
from deskmart.marts.models import MART_TABLES, Models
from deskmart.marts.staging import stage_tickets
from deskmart.operators.combine import aggregate, derive, union_all
from deskmart.quality.column_tests import ColumnTest
from deskmart.quality.suites import SUMMARY_TESTS, run_model_tests
from deskmart.session import materialize
from deskmart.sources.editions import Editions
from deskmart.sources.inputs import read_raw_tickets
from deskmart.sources.warehouse import Warehouse

AUDIT = "audit"

_DATE, _GROUP = "created_date", "assignment_group"
_RECONCILIATION_KEYS = {
    "incident_summary_mart": _DATE,
    "daily_kpis_mart": _DATE,
    "group_performance_mart": _GROUP,
}

_EXPECTED_SLA_STATUS = rules.sla_status(
    "resolution_time_hours", rules.level_target_hours("priority_level")
)
_SLA_LOGIC_TEST = ColumnTest(
    "sla_status",
    "sla_logic",
    lambda status: ~status.eqNullSafe(expr(_EXPECTED_SLA_STATUS)),
)


class AuditResult(NamedTuple):
    """Results of a warehouse audit.

    `outcomes` has one row per test. `disagreements` has one row per date or group whose mart count
    differs from staging: `model`, `column_name`, `value`, `staging_tickets` and `mart_tickets`.
    """

    outcomes: DataFrame
    disagreements: DataFrame


def audit_warehouse(
    warehouse: Warehouse, output_warehouse: Warehouse, raw: DataFrame | None = None
) -> AuditResult:
    """Run all tests on the marts of `warehouse` (read-only) and publish the results to `output_warehouse`.

    In addition to the standard tests, reconciles each mart's ticket counts per date or group with
    staging, and checks each stored SLA status against the value recomputed from its row. Pass `raw`
    to supply the source tickets for marts stored without a raw table.
    """
    raw = read_raw_tickets(warehouse.spark, warehouse.location) if raw is None else raw
    models = Models(stage_tickets(raw), *map(warehouse.read, MART_TABLES))
    mismatches = materialize(find_count_mismatches(models))
    column_results = run_model_tests(models, (*SUMMARY_TESTS, _SLA_LOGIC_TEST))
    results = union_all(
        [
            column_results,
            *(_count_test_result(mismatches, model) for model in _RECONCILIATION_KEYS),
        ]
    )
    tables = {
        "audit_outcomes": lambda: results,
        "audit_disagreements": lambda: mismatches,
    }
    return AuditResult(*Editions(output_warehouse, AUDIT).publish(tables).values())


def find_count_mismatches(models: Models) -> DataFrame:
    """Return the dates and groups whose ticket counts differ between a mart and staging; missing keys count as 0.

    The group mart is expected to exclude tickets without a group and groups below the minimum size.
    """
    staging_counts = materialize(
        aggregate(models.staging, [_DATE, _GROUP], tickets=ROWS)
    )
    group_counts = aggregate(
        staging_counts.filter(HAS_GROUP), [_GROUP], tickets="sum(tickets)"
    ).filter(meets_min_group_size("tickets"))
    return union_all(
        [
            _compare_counts(
                "incident_summary_mart", staging_counts, models.summary, "1"
            ),
            _compare_counts(
                "daily_kpis_mart", staging_counts, models.daily, "total_incidents"
            ),
            _compare_counts(
                "group_performance_mart",
                group_counts,
                models.groups,
                "total_assigned_incidents",
            ),
        ]
    )


def _compare_counts(
    model: str, expected: DataFrame, mart: DataFrame, tickets_per_row: str
) -> DataFrame:
    key = _RECONCILIATION_KEYS[model]
    combined = expected.selectExpr(key, "tickets AS due", "0 AS found").union(
        mart.selectExpr(key, "0", tickets_per_row)
    )
    counts = aggregate(
        combined, [key], staging_tickets=total("due"), mart_tickets=total("found")
    )
    return counts.filter("staging_tickets != mart_tickets").selectExpr(
        f"{literal(model)} AS model",
        f"{literal(key)} AS column_name",
        f"string({key}) AS value",
        "staging_tickets",
        "mart_tickets",
    )


def _count_test_result(mismatches: DataFrame, model: str) -> DataFrame:
    return derive(
        aggregate(mismatches, [], failures=f"count_if(model = {literal(model)})"),
        model=literal(model),
        column_name=literal(_RECONCILIATION_KEYS[model]),
        test_name=literal("consistent_counts"),
        status=rules.check_status("failures", "fail"),
    )
