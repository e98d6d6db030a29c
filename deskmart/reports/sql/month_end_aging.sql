SELECT cutoff_date, aging_bucket: label, incident_count: count(*), max_days_open: max(age)
FROM (
    SELECT cutoff_date: cutoff::DATE, age: date_sub('day', inc_sys_created_on, cutoff)::INT
    FROM $ticket_lifetimes
    JOIN generate_series(TIMESTAMP '2023-03-01', TIMESTAMP '2024-02-01', INTERVAL 1 MONTH) AS turns(cutoff)
        ON inc_sys_created_on < cutoff AND cutoff <= ended_at
)
ASOF JOIN $age_scale ON age <= up_to
GROUP BY ALL
