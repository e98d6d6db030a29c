SELECT DISTINCT ON (inc_number)
    inc_number, change_id, inc_priority, inc_assignment_group,
    due_at: inc_sys_created_on + to_hours(target),
    breached_at: greatest(due_at, updated_at)
FROM $ordered_changes
JOIN $known_priorities ON inc_priority = code
WHERE is_waiting AND due_at IS NOT NULL AND breached_at < least(next_at, TIMESTAMP '2024-04-01')
ORDER BY step
