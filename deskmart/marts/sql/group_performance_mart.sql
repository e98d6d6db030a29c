SELECT
    assignment_group: inc_assignment_group,
    total_assigned_incidents: count(*),
    incidents_resolved: count(*) FILTER (is_closed),
    incidents_pending: count(*) FILTER (is_open),
    volume_rank: row_number() OVER (ORDER BY count(*) DESC, inc_assignment_group),
    critical_incidents: count(*) FILTER (priority_rank = 1),
    high_incidents: count(*) FILTER (priority_rank = 2),
    high_priority_workload_pct: (round(avg(1e4 * (priority_rank <= 2)::INT)) / 100)::DECIMAL(18, 2),
    software_incidents: count(*) FILTER (inc_category = 'Software'),
    hardware_incidents: count(*) FILTER (inc_category = 'Hardware-Infrastructure'),
    workstation_incidents: count(*) FILTER (inc_category = 'Workstation'),
    network_incidents: count(*) FILTER (inc_category = 'Network'),
    primary_specialization: CASE greatest(software_incidents, hardware_incidents, workstation_incidents, network_incidents)
        WHEN software_incidents THEN 'Software'
        WHEN hardware_incidents THEN 'Hardware'
        WHEN workstation_incidents THEN 'Workstation'
        ELSE 'Network' END,
    avg_resolution_time_hours: avg(micros) FILTER (is_closed) / 3.6e9,
    median_resolution_time_hours: median(closed_hours),
    p90_resolution_time_hours: quantile_cont(closed_hours, 0.9),
    speed_rank: row_number() OVER (ORDER BY avg(micros) FILTER (is_closed) NULLS LAST, inc_assignment_group),
    resolution_rate_pct: (round(avg(1e4 * is_closed::INT)) / 100)::DECIMAL(18, 2),
    sla_compliance_pct: coalesce(round(avg(1e4 * met::INT)) / 100, 0)::DECIMAL(18, 2),
    sla_rank: row_number() OVER (ORDER BY sla_compliance_pct DESC, inc_assignment_group),
    fcr_rate_pct:
        coalesce(round(avg(if(hours <= 1, 1e4, 0)) FILTER (is_closed)) / 100, 0)::DECIMAL(18, 2),
    fcr_rank: row_number() OVER (ORDER BY fcr_rate_pct DESC, inc_assignment_group),
    avg_open_age_days: avg(age) FILTER (is_open),
    max_open_age_days: max(age) FILTER (is_open),
    performance_tier: CASE
        WHEN sla_compliance_pct >= 90 AND fcr_rate_pct >= 20 AND avg_resolution_time_hours <= 48 THEN 'High Performer'
        WHEN sla_compliance_pct >= 80 AND avg_resolution_time_hours <= 72 THEN 'Good Performer'
        WHEN sla_compliance_pct >= 70 THEN 'Average Performer'
        ELSE 'Needs Improvement' END,
    other_close_code: count(*) FILTER (inc_close_code = 'Other not on list'),
    training_close_code: count(*) FILTER (inc_close_code = 'User Education and Training'),
    config_change_close_code: count(*) FILTER (inc_close_code = 'Configuration Change'),
    no_fault_close_code: count(*) FILTER (inc_close_code = 'No Fault Found'),
    first_incident_date: min(created_date),
    last_incident_date: max(created_date),
    refreshed_at: TIMESTAMP '2024-02-01'
FROM (
    SELECT
        *,
        age: date_sub('day', inc_sys_created_on, TIMESTAMP '2024-02-01')::INT
    FROM $staged_tickets
    WHERE inc_assignment_group IS NOT NULL
)
GROUP BY inc_assignment_group
QUALIFY total_assigned_incidents >= 5
