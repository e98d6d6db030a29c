SELECT
    COLUMNS('^inc_'),
    reasons: concat_ws(
        ',',
        if(inc_number IS NULL, 'null_number', NULL),
        if(inc_sys_created_on IS NULL, 'null_created', NULL),
        if(category_ok, NULL, 'bad_category'),
        if(priority_ok, NULL, 'bad_priority'),
        if(state_ok, NULL, 'bad_state'),
        if(NOT times_ok, 'negative_hours', NULL)
    )
FROM $vetted_tickets
WHERE reasons <> ''
