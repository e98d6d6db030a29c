SELECT
    created_date,
    all_priorities: grouping(priority_level) = 1,
    all_categories: grouping(inc_category) = 1,
    priority_level,
    category: inc_category,
    incident_count: count(*),
    distinct_incidents: count(DISTINCT inc_number),
    sla_applicable_count: count(met),
    sla_met_count: count(*) FILTER (met)
FROM $staged_tickets
GROUP BY created_date, CUBE (priority_level, inc_category)
