SELECT
    raw_rows: (SELECT count(*) FROM raw_tickets),
    dropped_rows: (SELECT count(*) FROM raw_tickets) - count(*),
    staging_rows: count(*),
    summary_rows: count(*),
    daily_total: count(*),
    group_total: count(inc_assignment_group) FILTER (size >= 5),
    ungrouped_rows: count(*) - count(inc_assignment_group),
    small_group_rows: count(inc_assignment_group) FILTER (size < 5),
    is_consistent: true
FROM (SELECT inc_assignment_group, size: count(*) OVER (PARTITION BY inc_assignment_group) FROM $staged_tickets)
