WITH tickets AS $vetted_tickets
SELECT *, status: if(failures > 0, 'fail', 'pass')
FROM (
    SELECT column_name: 'inc_number', test_name: 'unique', failures: count(inc_number) FROM $duplicate_ticket_report
    UNION ALL SELECT 'inc_number', 'not_null', count(*) - count(inc_number) FROM tickets
    UNION ALL SELECT 'inc_sys_created_on', 'not_null', count(*) - count(inc_sys_created_on) FROM tickets
    UNION ALL SELECT 'inc_category', 'not_null', count(*) - count(inc_category) FROM tickets
    UNION ALL SELECT 'inc_priority', 'not_null', count(*) - count(inc_priority) FROM tickets
    UNION ALL SELECT 'inc_state', 'not_null', count(*) - count(inc_state) FROM tickets
    UNION ALL SELECT 'inc_category', 'accepted_values', count(*) FROM tickets WHERE NOT category_ok
    UNION ALL SELECT 'inc_priority', 'accepted_values', count(*) FROM tickets WHERE NOT priority_ok
    UNION ALL SELECT 'inc_state', 'accepted_values', count(*) FROM tickets WHERE NOT state_ok
    UNION ALL SELECT 'resolution_time_hours', 'range', count(*) FROM tickets WHERE NOT times_ok
)
