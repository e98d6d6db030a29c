SELECT
    created_date, total_incidents, incidents_closed, incidents_open, avg_resolution_time_hours, fcr_count,
    sla_compliance_pct
FROM $daily_kpis_mart
