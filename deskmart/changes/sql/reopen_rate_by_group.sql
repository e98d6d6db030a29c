WITH history AS (
    SELECT
        inc_number, inc_assignment_group, step: 0, since: inc_resolved_at,
        is_closed: (inc_state = 'Closed') IS TRUE, is_waiting: NULL
    FROM $starting_states
    UNION ALL
    SELECT
        inc_number, inc_assignment_group, step, updated_at,
        (NOT is_deleted AND inc_state = 'Closed') IS TRUE, is_waiting
    FROM $ordered_changes
),
closures AS (
    FROM history QUALIFY is_closed AND NOT lag(is_closed, 1, false) OVER (PARTITION BY inc_number ORDER BY step)
)
SELECT
    assignment_group: closures.inc_assignment_group,
    closure_count: count(*),
    reopened_count: count(*) FILTER (ending.is_waiting),
    reopened_pct: (round(1e4 * reopened_count / closure_count) / 100)::DECIMAL(18, 2),
    avg_hours_to_reopening: avg(epoch_us(ending.since) - epoch_us(closures.since)) FILTER (ending.is_waiting) / 3.6e9
FROM closures
ASOF LEFT JOIN (FROM history WHERE NOT is_closed) AS ending
    ON ending.inc_number = closures.inc_number AND closures.step < ending.step
GROUP BY 1
