WITH cells AS (
    SELECT *
    FROM (SELECT inc_number, COLUMNS(* EXCLUDE inc_number)::VARCHAR FROM raw_tickets)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE inc_number)))
),
differences AS (
    SELECT inc_number, name FROM cells GROUP BY ALL HAVING count(DISTINCT [cell]) > 1
)
SELECT
    inc_number,
    row_count: count(*),
    distinct_rows: count(DISTINCT ticket),
    differing_columns: (
        SELECT coalesce(string_agg(name, ',' ORDER BY name), '')
        FROM differences
        WHERE differences.inc_number IS NOT DISTINCT FROM ticket.inc_number
    )
FROM raw_tickets AS ticket
GROUP BY inc_number
HAVING row_count > 1
