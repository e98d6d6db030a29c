SELECT
    scope: ['category', 'service', 'total'][1 + grouping(inc_business_service) + grouping(inc_category)],
    business_service: inc_business_service,
    category: inc_category,
    total_incidents: count(*),
    distinct_incidents: count(DISTINCT inc_number),
    sla_compliance_pct: coalesce(round(avg(1e4 * met::INT)) / 100, 0)::DECIMAL(18, 2),
    median_hours: median(closed_hours),
    p90_hours: quantile_cont(closed_hours, 0.9)
FROM $staged_tickets
GROUP BY ROLLUP (inc_business_service, inc_category)
HAVING count(*) > 0
