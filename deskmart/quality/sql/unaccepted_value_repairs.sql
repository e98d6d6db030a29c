WITH lists(name, accepted) AS (VALUES
    ('inc_category', [
        'Software', 'Hardware-Infrastructure', 'Workstation', 'Finance', 'Network', 'Business Service',
        'Collaboration', 'Facilities', 'Hardware']),
    ('inc_priority', (SELECT list(code) FROM $known_priorities)),
    ('inc_state', ['New', 'In Progress', 'On Hold', 'Closed', 'Canceled'])
)
SELECT
    column_name: name,
    found: cell,
    row_count,
    repair: [
        word FOR word IN accepted
        IF regexp_extract_all(lower(word), '[\pL\pN]') = regexp_extract_all(lower(cell), '[\pL\pN]')
    ][1]
FROM (SELECT name, cell, row_count: count(*) FROM $ticket_cells GROUP BY ALL)
JOIN lists USING (name)
WHERE NOT list_contains(accepted, cell)
