SELECT
    created_date,
    published_incidents: coalesce(published.total_incidents, 0),
    published_closed: coalesce(published.incidents_closed, 0),
    published_sla_pct: coalesce(published.sla_compliance_pct, 0),
    restated_incidents: coalesce(restated.total_incidents, 0),
    restated_closed: coalesce(restated.incidents_closed, 0),
    restated_sla_pct: coalesce(restated.sla_compliance_pct, 0)
FROM $daily_kpis_mart AS published
FULL JOIN $incremental_daily_kpis AS restated USING (created_date)
WHERE created_date < '2024-02-01'
    AND (published_incidents, published_closed, published_sla_pct)
        <> (restated_incidents, restated_closed, restated_sla_pct)
