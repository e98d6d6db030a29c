SELECT column_name: name, null_count: count(*) - count(cell), total_rows: count(*)
FROM $ticket_cells
GROUP BY name
HAVING null_count > 0
