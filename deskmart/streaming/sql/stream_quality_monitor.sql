SELECT
    extract_date,
    delivered_rows: count(*),
    resent_rows: count(*) - count(DISTINCT change_id),
    late_changes: count(DISTINCT change_id) FILTER (extract_date > updated_at::DATE + 1),
    missing_keys: count(DISTINCT live_id) FILTER (inc_number IS NULL OR inc_sys_created_on IS NULL),
    bad_states: count(DISTINCT live_id) FILTER (state_ok IS NOT TRUE),
    resolution_outliers: count(DISTINCT live_id)
        FILTER (NOT times_ok OR inc_resolved_at > inc_sys_created_on + INTERVAL 720 HOURS),
    status: if(missing_keys + bad_states + resolution_outliers > 0, 'warn', 'pass')
FROM (
    WITH raw_tickets AS (SELECT *, live_id: if(is_deleted, NULL, change_id) FROM ticket_changes)
    FROM $vetted_tickets
)
GROUP BY extract_date
