-- The rows of a text relation `cells` whose times are null or read back exactly as written, typed.
SELECT
    * EXCLUDE (created, resolved) REPLACE (created AS inc_sys_created_on, resolved AS inc_resolved_at),
    resolution_time_hours: (epoch_us(resolved) - epoch_us(created)) / 3.6e9
FROM (
    SELECT
        *,
        created: try_strptime(inc_sys_created_on, '%Y-%m-%d %H:%M:%S'),
        resolved: try_strptime(inc_resolved_at, '%Y-%m-%d %H:%M:%S')
    FROM cells
)
WHERE if(isfinite(created), created::VARCHAR, NULL) IS NOT DISTINCT FROM inc_sys_created_on
    AND if(isfinite(resolved), resolved::VARCHAR, NULL) IS NOT DISTINCT FROM inc_resolved_at
