WITH changes AS $ordered_changes,
holds AS (
    SELECT inc_number, since: updated_at, until: next_at FROM changes WHERE inc_state = 'On Hold' AND NOT is_deleted
    UNION ALL
    SELECT inc_number, TIMESTAMP '2024-02-01', updated_at
    FROM changes JOIN $starting_states AS start USING (inc_number)
    WHERE step = 1 AND start.inc_state = 'On Hold'
),
closed AS (
    SELECT
        inc_assignment_group,
        took: epoch_us(inc_resolved_at) - epoch_us(inc_sys_created_on),
        allowed: target * 3.6e9,
        held: (
            SELECT coalesce(sum(greatest(
                epoch_us(least(until, inc_resolved_at)) - epoch_us(greatest(since, inc_sys_created_on)), 0)), 0)
            FROM holds
            WHERE holds.inc_number = latest.inc_number
        )
    FROM changes AS latest
    LEFT JOIN $known_priorities ON inc_priority = code
    WHERE next_at IS NULL AND NOT is_deleted AND inc_state = 'Closed' AND took IS NOT NULL
)
SELECT
    assignment_group: inc_assignment_group,
    closed_tickets: count(*),
    held_tickets: count(*) FILTER (held > 0),
    hours_on_hold: sum(held) / 3.6e9,
    sla_compliance_pct: (round(avg(if(took <= allowed, 1e4, 0))) / 100)::DECIMAL(18, 2),
    adjusted_compliance_pct: (round(avg(if(took - held <= allowed, 1e4, 0))) / 100)::DECIMAL(18, 2)
FROM closed
GROUP BY 1
