WITH merged AS $ticket_changes_merge
SELECT
    assignment_group: inc_assignment_group,
    open_incidents: count(DISTINCT inc_number),
    urgent_incidents: count(DISTINCT inc_number) FILTER (priority_rank <= 2),
    oldest_created_at: min(inc_sys_created_on)
FROM (WITH raw_tickets AS (FROM merged) FROM $judged_tickets)
WHERE is_open AND inc_number IS NOT NULL
GROUP BY ALL
