SELECT DISTINCT ON (inc_number) *, source_rows: count(*) OVER (PARTITION BY inc_number)
FROM raw_tickets
WHERE inc_number IS NOT NULL AND inc_sys_created_on IS NOT NULL
ORDER BY inc_resolved_at DESC NULLS LAST, COLUMNS('^inc_') DESC NULLS LAST
