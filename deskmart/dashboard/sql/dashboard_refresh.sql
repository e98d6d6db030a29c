SELECT chart: 'chart_daily_volume', label: created_date::VARCHAR, value: total_incidents::DOUBLE
FROM $chart_daily_volume
UNION ALL SELECT 'chart_sla_compliance', NULL, avg_sla_compliance_pct FROM $chart_sla_compliance
UNION ALL SELECT 'chart_fcr_rate', NULL, avg_fcr_rate_pct FROM $chart_fcr_rate
UNION ALL SELECT 'chart_weekly_sla', created_week::VARCHAR, avg_sla_compliance_pct FROM $chart_weekly_sla
UNION ALL SELECT 'chart_top_groups', assignment_group, total_assigned_incidents FROM $chart_top_groups
UNION ALL SELECT 'chart_priority_share', priority_level, incident_count FROM $chart_priority_share
UNION ALL SELECT 'chart_category_counts', category, incident_count FROM $chart_category_counts
UNION ALL SELECT 'chart_resolution_histogram', bin::VARCHAR, incident_count FROM $chart_resolution_histogram
UNION ALL SELECT 'chart_hourly_pattern', created_hour::VARCHAR, incident_count FROM $chart_hourly_pattern
UNION ALL SELECT 'open_ticket_aging', aging_bucket, incident_count FROM $open_ticket_aging
UNION ALL SELECT 'chart_close_codes', close_code, incident_count FROM $chart_close_codes
UNION ALL SELECT 'chart_business_hours_share', created_during_business_hours, incident_count
FROM $chart_business_hours_share
