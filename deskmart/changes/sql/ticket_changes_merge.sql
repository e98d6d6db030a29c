SELECT raw_tickets.*, change_id: NULL::BIGINT FROM raw_tickets ANTI JOIN ticket_changes USING (inc_number)
UNION ALL
SELECT COLUMNS('^inc_'), change_id FROM $ordered_changes WHERE next_at IS NULL AND NOT is_deleted
