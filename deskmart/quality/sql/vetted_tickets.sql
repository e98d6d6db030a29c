-- All raw rows, with whether their values are accepted ones; null where the value is null.
SELECT
    *,
    category_ok: inc_category IN (
        'Software', 'Hardware-Infrastructure', 'Workstation', 'Finance', 'Network', 'Business Service',
        'Collaboration', 'Facilities', 'Hardware'),
    priority_ok: inc_priority IN (SELECT code FROM $known_priorities),
    state_ok: inc_state IN ('New', 'In Progress', 'On Hold', 'Closed', 'Canceled'),
    times_ok: inc_resolved_at >= inc_sys_created_on
FROM raw_tickets
