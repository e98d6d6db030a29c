SELECT
    business_service: inc_business_service,
    window_start: time_bucket(INTERVAL 15 MINUTES, inc_sys_created_on) - to_minutes(earlier),
    window_end: window_start + INTERVAL 60 MINUTES,
    incident_count: count(DISTINCT inc_number)
FROM (SELECT *, earlier: unnest([0, 15, 30, 45]) FROM $staged_tickets WHERE priority_rank <= 2)
GROUP BY 1, 2
HAVING incident_count >= 3
