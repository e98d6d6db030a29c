-- The accepted priorities with their level, rank and SLA target in hours.
SELECT *
FROM (VALUES
    ('1 - Critical', 'Critical', 1, 4),
    ('2 - High', 'High', 2, 24),
    ('3 - Moderate', 'Moderate', 3, 72),
    ('4 - Low', 'Low', 4, 168)
) AS priorities(code, level, place, target)
