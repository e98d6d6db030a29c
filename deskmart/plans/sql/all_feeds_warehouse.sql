-- The daily mart over the rows of all three exports, with the changes merged in.
WITH exported AS (
    FROM raw_tickets
    UNION ALL BY NAME SELECT COLUMNS('^inc_') FROM $extract_sheet_to_csv
    UNION ALL BY NAME SELECT COLUMNS('^inc_') FROM $load_csv_to_raw_table
),
merged AS (WITH raw_tickets AS (FROM exported) FROM $ticket_changes_merge)
SELECT * REPLACE (TIMESTAMP '2024-04-01' AS refreshed_at)
FROM (WITH raw_tickets AS (FROM merged) FROM $daily_kpis_mart)
