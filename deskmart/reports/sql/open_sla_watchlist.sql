SELECT
    assignment_group: inc_assignment_group,
    incident_number: inc_number,
    due_at: min(inc_sys_created_on + to_hours(target)),
    hours_left: (epoch_us(due_at) - epoch_us(TIMESTAMP '2024-02-01')) / 3.6e9,
    is_overdue: hours_left < 0,
    queue_position: row_number() OVER (PARTITION BY inc_assignment_group ORDER BY due_at, inc_number)
FROM $staged_tickets
WHERE is_open AND target IS NOT NULL
GROUP BY 1, 2
