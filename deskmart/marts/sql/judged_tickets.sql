-- All raw rows with their duration, priority level and SLA verdict; `met` is null without hours.
SELECT
    raw_tickets.*,
    inc_sys_created_on::DATE AS created_date,
    epoch_us(inc_resolved_at) - epoch_us(inc_sys_created_on) AS micros,
    micros / 3.6e9 AS hours,
    coalesce(known.level, 'Unknown') AS priority_level,
    coalesce(known.place, 999) AS priority_rank,
    known.target,
    if(hours IS NOT NULL, coalesce(hours <= known.target, false), NULL) AS met,
    coalesce(inc_state = 'Closed', false) AS is_closed,
    coalesce(inc_state IN ('New', 'In Progress', 'On Hold'), false) AS is_open,
    if(is_closed, hours, NULL) AS closed_hours
FROM raw_tickets
LEFT JOIN $known_priorities AS known ON inc_priority = known.code
