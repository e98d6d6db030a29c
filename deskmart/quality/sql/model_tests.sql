-- Correct models can fail only five of their tests, all through faults of the raw rows.
WITH staged AS $staged_tickets,
repeated AS (SELECT inc_number FROM staged GROUP BY ALL HAVING count(*) > 1),
outcomes(model, column_name, test_names, failures) AS (VALUES
    ('staging_incidents', 'incident_number', ['unique'], (SELECT count(*) FROM repeated)),
    ('staging_incidents', 'category', ['not_null'], (SELECT count(*) - count(inc_category) FROM staged)),
    ('staging_incidents', 'current_state', ['not_null'], (SELECT count(*) - count(inc_state) FROM staged)),
    ('staging_incidents', 'resolution_time_hours', ['range'], (SELECT count(*) FROM staged WHERE hours < 0)),
    ('incident_summary_mart', 'incident_number', ['unique'], (SELECT count(*) FROM repeated)),
    ('staging_incidents', 'incident_number', ['not_null'], 0),
    ('staging_incidents', 'priority_level', ['not_null', 'accepted_values'], 0),
    ('staging_incidents', 'created_at', ['not_null'], 0),
    ('staging_incidents', 'sla_status', ['accepted_values'], 0),
    ('incident_summary_mart', 'incident_number', ['not_null'], 0),
    ('incident_summary_mart', 'resolution_timeframe', ['accepted_values'], 0),
    ('incident_summary_mart', 'fcr_flag', ['accepted_values'], 0),
    ('incident_summary_mart', 'aging_bucket', ['accepted_values'], 0),
    ('daily_kpis_mart', 'created_date', ['not_null', 'unique'], 0),
    ('daily_kpis_mart', 'total_incidents', ['not_null', 'range'], 0),
    ('daily_kpis_mart', 'sla_compliance_pct', ['range'], 0),
    ('daily_kpis_mart', 'closure_rate_pct', ['range'], 0),
    ('group_performance_mart', 'assignment_group', ['not_null', 'unique'], 0),
    ('group_performance_mart', 'total_assigned_incidents', ['not_null', 'range'], 0),
    ('group_performance_mart', 'performance_tier', ['accepted_values'], 0),
    ('group_performance_mart', 'sla_compliance_pct', ['range'], 0)
)
SELECT model, column_name, test_name: unnest(test_names), failures, status: if(failures > 0, 'fail', 'pass')
FROM outcomes
