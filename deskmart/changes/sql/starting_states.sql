-- The row of the full extract with which each ticket's history starts.
FROM raw_tickets
WHERE inc_number IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY inc_number
    ORDER BY inc_resolved_at DESC NULLS LAST, inc_sys_created_on DESC NULLS LAST,
        inc_state DESC NULLS LAST, inc_assignment_group DESC NULLS LAST
)
