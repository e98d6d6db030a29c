WITH reports AS (FROM $staged_tickets WHERE inc_caller_id IS NOT NULL AND inc_cmdb_ci IS NOT NULL),
fixes AS (
    SELECT *, recurred: EXISTS (
        FROM reports AS later
        WHERE later.inc_caller_id = fix.inc_caller_id
            AND later.inc_cmdb_ci = fix.inc_cmdb_ci
            AND later.inc_number <> fix.inc_number
            AND later.inc_sys_created_on > fix.inc_resolved_at
            AND later.inc_sys_created_on <= fix.inc_resolved_at + INTERVAL 168 HOURS
    )
    FROM reports AS fix
    WHERE is_closed AND hours >= 0 AND inc_assignment_group IS NOT NULL
)
SELECT
    assignment_group: inc_assignment_group,
    fix_count: count(*),
    recurred_count: count(*) FILTER (recurred),
    recurrence_pct: (round(avg(1e4 * recurred::INT)) / 100)::DECIMAL(18, 2),
    fcr_count: count(*) FILTER (hours <= 1),
    fcr_recurred_count: count(*) FILTER (hours <= 1 AND recurred)
FROM fixes
GROUP BY 1
