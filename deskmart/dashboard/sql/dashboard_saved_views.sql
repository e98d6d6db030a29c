SELECT
    view_id,
    active_days: count(DISTINCT created_date),
    total_incidents: count(created_date),
    selected_incidents: count(created_date) FILTER (chosen),
    closed_incidents: count(*) FILTER (chosen AND is_closed),
    avg_resolution_time_hours: avg(closed_hours) FILTER (chosen)
FROM (
    SELECT
        *,
        chosen: (coalesce(len(priority_levels), 0) = 0 OR list_contains(priority_levels, priority_level))
            AND (coalesce(len(categories), 0) = 0 OR list_contains(categories, inc_category))
    FROM dashboard_views
    LEFT JOIN $staged_tickets
        ON created_date >= coalesce(start_date, '-infinity') AND created_date < coalesce(end_date, 'infinity')
)
GROUP BY view_id
