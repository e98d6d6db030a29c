-- Every snapshot rebuilt from scratch.
WITH snapshots AS (SELECT DISTINCT snapshot_date: extract_date FROM ticket_changes),
latest AS (
    SELECT *
    FROM snapshots JOIN ticket_changes ON extract_date <= snapshot_date AND inc_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, inc_number ORDER BY updated_at DESC, change_id DESC) = 1
),
known AS (
    SELECT * FROM (FROM snapshots, raw_tickets) ANTI JOIN latest USING (snapshot_date, inc_number)
    UNION ALL
    SELECT snapshot_date, COLUMNS('^inc_') FROM latest WHERE NOT is_deleted
)
SELECT
    snapshot_date,
    assignment_group: inc_assignment_group,
    total_assigned_incidents: count(*),
    incidents_resolved: count(*) FILTER (is_closed),
    incidents_pending: count(*) FILTER (is_open),
    avg_resolution_time_hours: avg(micros) FILTER (is_closed) / 3.6e9,
    sla_compliance_pct: coalesce(round(avg(1e4 * met::INT)) / 100, 0)::DECIMAL(18, 2),
    sla_rank: row_number() OVER (PARTITION BY snapshot_date ORDER BY sla_compliance_pct DESC, inc_assignment_group),
    fcr_rate_pct: coalesce(round(avg(if(hours <= 1, 1e4, 0)) FILTER (is_closed)) / 100, 0)::DECIMAL(18, 2),
    avg_open_age_days: avg(date_sub('day', inc_sys_created_on, snapshot_date::TIMESTAMP)) FILTER (is_open),
    performance_tier: CASE
        WHEN sla_compliance_pct >= 90 AND fcr_rate_pct >= 20 AND avg_resolution_time_hours <= 48 THEN 'High Performer'
        WHEN sla_compliance_pct >= 80 AND avg_resolution_time_hours <= 72 THEN 'Good Performer'
        WHEN sla_compliance_pct >= 70 THEN 'Average Performer'
        ELSE 'Needs Improvement' END
FROM (WITH raw_tickets AS (FROM known) FROM $staged_tickets)
WHERE inc_assignment_group IS NOT NULL
GROUP BY snapshot_date, inc_assignment_group
QUALIFY total_assigned_incidents >= 5
