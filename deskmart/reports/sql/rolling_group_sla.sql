SELECT DISTINCT
    assignment_group: inc_assignment_group,
    created_date,
    incidents_7d: count(*) OVER one_week,
    sla_pct_7d: coalesce(round(avg(1e4 * met::INT) OVER one_week) / 100, 0)::DECIMAL(18, 2),
    incidents_28d: count(*) OVER four_weeks,
    sla_pct_28d: coalesce(round(avg(1e4 * met::INT) OVER four_weeks) / 100, 0)::DECIMAL(18, 2)
FROM $staged_tickets
WHERE inc_assignment_group IS NOT NULL
WINDOW
    one_week AS (PARTITION BY inc_assignment_group ORDER BY created_date RANGE INTERVAL 6 DAYS PRECEDING),
    four_weeks AS (PARTITION BY inc_assignment_group ORDER BY created_date RANGE INTERVAL 27 DAYS PRECEDING)
