WITH paused AS (
    SELECT *, pause: inc_sys_created_on - lag(inc_sys_created_on)
        OVER (PARTITION BY inc_cmdb_ci ORDER BY inc_sys_created_on)
    FROM $staged_tickets
    WHERE inc_cmdb_ci IS NOT NULL
),
runs AS (
    SELECT *, run: count(*) FILTER (pause > INTERVAL 30 MINUTES)
        OVER (PARTITION BY inc_cmdb_ci ORDER BY inc_sys_created_on)
    FROM paused
)
SELECT
    configuration_item: inc_cmdb_ci,
    first_created_at: min(inc_sys_created_on),
    last_created_at: max(inc_sys_created_on),
    incident_count: count(DISTINCT inc_number),
    caller_count: count(DISTINCT inc_caller_id),
    group_count: count(DISTINCT inc_assignment_group)
FROM runs
GROUP BY inc_cmdb_ci, run
HAVING incident_count >= 5
