SELECT change_id, updated_at, COLUMNS('^inc_') FROM $ordered_changes WHERE next_at IS NULL AND NOT is_deleted
