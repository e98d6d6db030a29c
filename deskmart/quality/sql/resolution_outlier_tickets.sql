SELECT
    inc_number, inc_assignment_group, inc_priority, inc_state, inc_sys_created_on, inc_resolved_at,
    resolution_time_hours: hours,
    reason: if(hours < 0, 'negative', 'over_720_hours')
FROM $judged_tickets
WHERE hours NOT BETWEEN 0 AND 720
