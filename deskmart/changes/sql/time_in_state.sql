SELECT inc_assignment_group, inc_state, ticket_count: count(*), total_hours: sum(hours), median_hours: median(hours)
FROM (
    SELECT
        inc_assignment_group, inc_state, inc_number,
        hours: sum(epoch_us(least(next_at, TIMESTAMP '2024-04-01')) - epoch_us(updated_at)) / 3.6e9
    FROM $ordered_changes
    WHERE is_waiting AND updated_at < TIMESTAMP '2024-04-01'
    GROUP BY ALL
)
GROUP BY ALL
