-- One row per cell of the raw tickets, as text.
SELECT *
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_tickets)
UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
