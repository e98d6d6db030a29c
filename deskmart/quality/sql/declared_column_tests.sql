WITH counts AS (SELECT name, cell, n: count(*) FROM $ticket_cells GROUP BY ALL),
outcomes AS (
    SELECT
        rule_id, column_name, test_name,
        failures: CASE
            WHEN column_type IS NULL THEN NULL
            WHEN test_name = 'not_null' THEN
                (SELECT coalesce(sum(n), 0) FROM counts WHERE name = column_name AND cell IS NULL)
            WHEN test_name = 'unique' THEN
                (SELECT count(cell) FROM counts WHERE name = column_name AND n > 1)
            WHEN test_name = 'accepted_values' AND column_type = 'VARCHAR' THEN
                (SELECT coalesce(sum(n), 0) FROM counts
                 WHERE name = column_name AND cell IS NOT NULL AND list_contains(accepted, cell) IS NOT TRUE)
        END::BIGINT
    FROM column_rules
    LEFT JOIN (SELECT column_name, column_type FROM (DESCRIBE raw_tickets)) USING (column_name)
)
SELECT *, status: CASE WHEN failures > 0 THEN 'fail' WHEN failures = 0 THEN 'pass' ELSE 'invalid' END
FROM outcomes
