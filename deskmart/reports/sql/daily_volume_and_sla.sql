SELECT created_date, total_incidents, sla_compliance_pct FROM $daily_kpis_mart ORDER BY 1 DESC
