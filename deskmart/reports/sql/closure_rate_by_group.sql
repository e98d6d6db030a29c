SELECT
    inc_assignment_group,
    total_tickets: count(*),
    closed_tickets: count(*) FILTER (inc_state ILIKE 'closed'),
    closure_rate_percent: (round(1e4 * closed_tickets / total_tickets) / 100)::DECIMAL(18, 2)
FROM raw_tickets
GROUP BY inc_assignment_group
