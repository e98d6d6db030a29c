WITH speed_scale(up_to, label) AS (
    VALUES (1, '≤ 1 hour'), (4, '1-4 hours'), (24, '4-24 hours'), (72, '1-3 days'), (168, '3-7 days'),
           ('infinity'::DOUBLE, '> 1 week')
),
aged AS (
    SELECT
        *,
        age: if(current_state IN ('New', 'In Progress', 'On Hold'), date_sub('day', created_at, refreshed_at), NULL)
    FROM $staging_incidents
)
SELECT
    incident_number, category, priority_level, priority_rank, current_state, assignment_group, assigned_to,
    business_service, close_code, created_at, resolved_at, resolution_time_hours, resolution_time_business_days,
    sla_status, created_date, created_year, created_month, created_week, created_day_of_week, created_hour,
    resolution_timeframe: CASE resolved_at::DATE = created_date
        WHEN true THEN 'Same Day' WHEN false THEN 'Multi-Day' ELSE 'Unresolved' END,
    resolution_time_bucket: coalesce(
        (SELECT arg_min(label, up_to) FROM speed_scale WHERE resolution_time_hours <= up_to), 'Unresolved'),
    fcr_flag: if(resolution_time_hours <= 1, 'FCR', 'Non-FCR'),
    created_during_business_hours: if(
        isodow(created_date) <= 5 AND created_hour >= 9 AND created_hour < 18, 'Business Hours', 'Off Hours'),
    days_open: age::INT,
    aging_bucket: (SELECT arg_min(label, up_to) FROM $age_scale WHERE age <= up_to),
    time_of_day_created: CASE
        WHEN created_hour > 18 THEN 'Evening' WHEN created_hour > 12 THEN 'Afternoon'
        WHEN created_hour > 5 THEN 'Morning' ELSE 'Night' END,
    weekend_flag: if(isodow(created_date) > 5, 'Weekend', 'Weekday')
FROM aged
