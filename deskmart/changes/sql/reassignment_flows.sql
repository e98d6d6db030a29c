SELECT
    from_group,
    to_group,
    handoff_count: count(*),
    ticket_count: count(DISTINCT inc_number),
    return_count: count(*) FILTER (been_there)
FROM (
    SELECT
        inc_number,
        from_group: lag(inc_assignment_group) OVER (PARTITION BY inc_number ORDER BY step),
        to_group: inc_assignment_group,
        been_there: step > min(step) OVER (PARTITION BY inc_number, inc_assignment_group)
    FROM $ordered_changes
    WHERE NOT is_deleted AND inc_assignment_group IS NOT NULL
)
WHERE from_group <> to_group
GROUP BY ALL
