-- The records that are neither empty nor a header, cut into their fields.
SELECT
    file_name,
    fields: [
        nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(',' || record_text, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ]
FROM csv_records
WHERE record_text NOT IN ('', (SELECT string_agg(column_name, ',') FROM (DESCRIBE raw_tickets)))
