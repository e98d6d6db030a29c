-- The records that fit the raw table, with the name of their file.
WITH cells AS (
    SELECT COLUMNS(*)::VARCHAR, file_name: '' FROM raw_tickets WHERE false
    UNION ALL
    SELECT f[1], f[2], f[3], f[4], f[5], f[6], f[7], f[8], f[9], f[10], f[11], f[12], f[13], f[14], f[15], file_name
    FROM $split_records AS records(file_name, f)
    WHERE len(f) = 15
)
SELECT * FROM $typed_cells
