SELECT
    file_name,
    loaded_rows: count(loaded.file_name),
    rejected_rows: max(records) - loaded_rows,
    first_created_at: min(inc_sys_created_on),
    last_created_at: max(inc_sys_created_on)
FROM (SELECT file_name, records: count(*) FROM $split_records GROUP BY ALL)
LEFT JOIN $loaded_records AS loaded USING (file_name)
GROUP BY file_name
