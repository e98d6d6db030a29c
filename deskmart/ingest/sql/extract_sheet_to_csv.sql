WITH cells AS (
    SELECT if(COLUMNS('^inc_') IN ('', 'N/A', 'NULL', '#N/A'), NULL, COLUMNS('^inc_'))
    FROM sheet_rows
    WHERE sheet_name = 'Raw Data'
)
SELECT * FROM $typed_cells
