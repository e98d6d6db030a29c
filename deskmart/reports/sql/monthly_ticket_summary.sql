SELECT
    ticket_month: strftime(created_date, '%Y-%m'),
    total_tickets: count(*),
    avg_resolution_time_hours: (round(avg(micros) / 3.6e7) / 100)::DECIMAL(18, 2),
    closure_rate_percent: (round(avg(if(inc_state ILIKE 'closed', 1e4, 0))) / 100)::DECIMAL(18, 2)
FROM $judged_tickets
GROUP BY ALL
