SELECT
    assignment_group: inc_assignment_group,
    close_code: inc_close_code,
    incident_count: count(*),
    group_share_pct: (round(1e4 * count(*) / sum(count(*)) OVER team) / 100)::DECIMAL(18, 2),
    lift: (count(*) / sum(count(*)) OVER team) / (sum(count(*)) OVER code / sum(count(*)) OVER ()),
    code_rank: (row_number() OVER (team ORDER BY count(*) DESC, inc_close_code NULLS LAST))::INT
FROM $staged_tickets
WHERE is_closed AND inc_assignment_group IS NOT NULL
GROUP BY 1, 2
WINDOW team AS (PARTITION BY inc_assignment_group), code AS (PARTITION BY inc_close_code)
