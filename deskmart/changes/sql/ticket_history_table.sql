WITH runs AS (
    SELECT *, run: step - row_number() OVER (
        PARTITION BY inc_number, inc_state, inc_priority, inc_assignment_group ORDER BY step)
    FROM $ordered_changes
    WHERE NOT is_deleted
)
SELECT
    change_id: arg_min(change_id, step),
    inc_number,
    version_no: (row_number() OVER (PARTITION BY inc_number ORDER BY min(step)))::INT,
    inc_state,
    inc_priority,
    inc_assignment_group,
    valid_from: min(updated_at),
    valid_to: arg_max_null(next_at, step),
    is_current: valid_to IS NULL
FROM runs
GROUP BY inc_number, inc_state, inc_priority, inc_assignment_group, run
