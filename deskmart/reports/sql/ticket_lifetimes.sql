-- The staged rows whose outstanding time is known; it never ends for those still open.
SELECT *, ended_at: coalesce(inc_resolved_at, 'infinity')
FROM $staged_tickets
WHERE coalesce(hours >= 0, is_open)
