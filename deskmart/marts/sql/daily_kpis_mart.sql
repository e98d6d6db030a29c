SELECT
    created_date,
    created_year: year(created_date)::INT,
    created_month: month(created_date)::INT,
    created_week: week(created_date)::INT,
    weekend_flag: if(isodow(created_date) > 5, 'Weekend', 'Weekday'),
    total_incidents: count(*),
    incidents_closed: count(*) FILTER (is_closed),
    incidents_open: count(*) FILTER (is_open),
    critical_incidents: count(*) FILTER (priority_rank = 1),
    high_incidents: count(*) FILTER (priority_rank = 2),
    moderate_incidents: count(*) FILTER (priority_rank = 3),
    low_incidents: count(*) FILTER (priority_rank = 4),
    software_incidents: count(*) FILTER (inc_category = 'Software'),
    hardware_incidents: count(*) FILTER (inc_category = 'Hardware-Infrastructure'),
    workstation_incidents: count(*) FILTER (inc_category = 'Workstation'),
    network_incidents: count(*) FILTER (inc_category = 'Network'),
    avg_resolution_time_hours: avg(closed_hours),
    median_resolution_time_hours: median(closed_hours),
    p90_resolution_time_hours: quantile_cont(closed_hours, 0.9),
    min_resolution_time_hours: min(closed_hours),
    max_resolution_time_hours: max(closed_hours),
    sla_met_count: count(*) FILTER (met),
    sla_missed_count: count(*) FILTER (NOT met),
    sla_applicable_count: count(met),
    sla_compliance_pct: coalesce(round(avg(1e4 * met::INT)) / 100, 0)::DECIMAL(18, 2),
    fcr_count: count(*) FILTER (hours <= 1),
    fcr_rate_pct: coalesce(round(1e4 * fcr_count / nullif(incidents_closed, 0)) / 100, 0)::DECIMAL(18, 2),
    same_day_resolutions: count(*) FILTER (inc_resolved_at::DATE = created_date),
    same_day_resolution_pct:
        coalesce(round(1e4 * same_day_resolutions / nullif(incidents_closed, 0)) / 100, 0)::DECIMAL(18, 2),
    business_hours_incidents: count(*) FILTER (isodow(created_date) <= 5 AND hour(inc_sys_created_on) BETWEEN 9 AND 17),
    off_hours_incidents: total_incidents - business_hours_incidents,
    closure_rate_pct: (round(avg(1e4 * is_closed::INT)) / 100)::DECIMAL(18, 2),
    critical_incident_pct: (round(avg(1e4 * (priority_rank = 1)::INT)) / 100)::DECIMAL(18, 2),
    high_priority_incident_pct: (round(avg(1e4 * (priority_rank <= 2)::INT)) / 100)::DECIMAL(18, 2),
    refreshed_at: TIMESTAMP '2024-02-01'
FROM $staged_tickets
GROUP BY created_date
