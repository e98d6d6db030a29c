SELECT
    category: inc_category,
    ticket_count: count(*),
    percentage: (round(1e4 * count(*) / sum(count(*)) OVER ()) / 100)::DECIMAL(18, 2)
FROM raw_tickets
GROUP BY inc_category
