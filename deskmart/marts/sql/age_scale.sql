-- The ageing labels, each with the greatest age in days that it covers.
SELECT *
FROM (VALUES
    (1, 'New (≤ 1 day)'),
    (7, 'Recent (1-7 days)'),
    (30, 'Aging (1-4 weeks)'),
    (2147483647, 'Critical Age (> 30 days)')
) AS scale(up_to, label)
