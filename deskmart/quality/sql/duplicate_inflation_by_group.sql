SELECT
    assignment_group: inc_assignment_group,
    row_count: count(*),
    incident_count: count(DISTINCT inc_number),
    sla_pct_by_row: coalesce(round(avg(1e4 * met::INT)) / 100, 0)::DECIMAL(18, 2),
    sla_pct_by_incident: coalesce(round(avg(1e4 * all_met::INT) FILTER (copy = 1)) / 100, 0)::DECIMAL(18, 2)
FROM (
    SELECT *, all_met: bool_and(met) OVER incident, copy: row_number() OVER incident
    FROM $staged_tickets
    WHERE inc_assignment_group IS NOT NULL
    WINDOW incident AS (PARTITION BY inc_assignment_group, inc_number)
)
GROUP BY 1
