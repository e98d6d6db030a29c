SELECT
    assignment_group,
    position: row_number() OVER (ORDER BY sla_compliance_pct DESC, volume_rank),
    total_assigned_incidents,
    avg_resolution_time_hours,
    sla_compliance_pct
FROM $group_performance_mart
