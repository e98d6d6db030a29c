-- Each numbered change once, with its place among the ticket's changes and the time of the next one.
SELECT
    *,
    step: row_number() OVER in_order,
    next_at: lead(updated_at) OVER in_order,
    is_waiting: NOT is_deleted AND inc_state IN ('New', 'In Progress', 'On Hold')
FROM (SELECT DISTINCT * FROM ticket_changes WHERE inc_number IS NOT NULL)
WINDOW in_order AS (PARTITION BY inc_number ORDER BY updated_at, change_id)
