"""Root cause reports: high-volume configuration items, outages and related incidents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from deskmart.functions.expressions import ROWS
from deskmart.functions.ratios import percentage
from deskmart.functions.times import MINUTE
from deskmart.marts.staging import read_staged
from deskmart.operators.combine import aggregate, derive, with_global_aggregates
from deskmart.operators.components import connected_components
from deskmart.operators.ordering import with_row_number
from deskmart.operators.sessions import with_session_start
from deskmart.operators.skew import lookup_join
from deskmart.session import materialize

NUMBER = "incident_number"
ITEM = "configuration_item"
CALLER = "caller_id"

RELATED_MAX_GAP = 30 * MINUTE
BURST_MIN_INCIDENTS = 5


def problem_item_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all configuration items by incident count, with the cumulative percentage of the total."""
    tickets = read_staged(spark, data_dir).filter(f"{ITEM} IS NOT NULL")
    item_counts = materialize(
        aggregate(tickets, [ITEM], incident_count=f"count(DISTINCT {NUMBER})")
    )
    ranked = with_row_number(
        item_counts,
        [],
        [desc("incident_count"), ITEM],
        cumulative_incidents="incident_count",
    )
    with_total = with_global_aggregates(
        ranked, item_counts, all_incidents="sum(incident_count)"
    )
    return derive(
        with_total, cumulative_pct=percentage("cumulative_incidents", "all_incidents")
    ).drop("all_incidents")


def incident_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely outages by sessionizing each configuration item's incidents with a maximum gap of 30 minutes."""
    tickets = read_staged(spark, data_dir).filter(f"{ITEM} IS NOT NULL")
    tickets = tickets.select(ITEM, "created_at", NUMBER, CALLER, "assignment_group")
    return aggregate(
        with_session_start(tickets, [ITEM], "created_at", RELATED_MAX_GAP),
        [ITEM, "opener.created_at AS first_created_at"],
        last_created_at="max(created_at)",
        incident_count=f"count(DISTINCT {NUMBER})",
        caller_count=f"count(DISTINCT {CALLER})",
        group_count="count(DISTINCT assignment_group)",
    ).filter(f"incident_count >= {BURST_MIN_INCIDENTS}")


def related_incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster incidents linked, directly or transitively, by a shared configuration item or caller session.

    All tickets in a session belong to the same connected component, so each is linked only to the
    session's first ticket. This produces one edge per row instead of one per pair.
    """
    staged = read_staged(spark, data_dir)
    events = staged.selectExpr(
        NUMBER, "created_at", f"posexplode(array({ITEM}, {CALLER})) AS (kind, name)"
    )
    events = events.filter("name IS NOT NULL")
    sessionized = with_session_start(
        events, ["kind", "name"], "created_at", RELATED_MAX_GAP, [NUMBER]
    )
    members = connected_components(
        sessionized.selectExpr(f"{NUMBER} AS a", f"opener.{NUMBER} AS b")
    )
    clusters = materialize(
        aggregate(members, ["component"], cluster_id="min(node)", cluster_size=ROWS)
    )
    clustered = lookup_join(members, clusters, ["component"]).drop("component")

    link_flags = staged.selectExpr(NUMBER, "false AS is_linked").union(
        members.selectExpr("node", "true")
    )
    singletons = aggregate(link_flags, [NUMBER], is_linked="bool_or(is_linked)").filter(
        "NOT is_linked"
    )
    return singletons.selectExpr(
        NUMBER, f"{NUMBER} AS cluster_id", "1L AS cluster_size"
    ).union(clustered)
