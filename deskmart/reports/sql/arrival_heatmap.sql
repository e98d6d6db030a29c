SELECT
    created_day_of_week: (cell // 24)::INT,
    created_hour: (cell % 24)::INT,
    incident_count: count(created_date),
    peak_count: coalesce(max(that_hour), 0),
    sla_compliance_pct: coalesce(round(avg(1e4 * met::INT)) / 100, 0)::DECIMAL(18, 2)
FROM range(168) AS week(cell)
LEFT JOIN (
    SELECT *, that_hour: count(*) OVER (PARTITION BY date_trunc('hour', inc_sys_created_on)) FROM $staged_tickets
) ON cell = 24 * dayofweek(created_date) + hour(inc_sys_created_on)
GROUP BY cell
