SELECT *, status: if(found > 0, 'warn', 'pass')
FROM (VALUES
    ('duplicate_numbers', (SELECT count(*) FROM $duplicate_ticket_report)),
    ('resolution_outliers', (SELECT count(*) FROM $resolution_outlier_tickets))
) AS checks(check_name, found)
