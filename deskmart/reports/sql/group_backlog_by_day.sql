SELECT
    assignment_group: inc_assignment_group,
    report_date,
    opened: count(*) FILTER (created_date = report_date),
    resolved: count(*) FILTER (ended_at::DATE = report_date),
    backlog: count(*) FILTER (ended_at::DATE > report_date)
FROM $ticket_lifetimes
JOIN (SELECT report_date: range::DATE FROM range(DATE '2023-02-01', DATE '2024-02-01', INTERVAL 1 DAY))
    ON report_date BETWEEN created_date AND ended_at::DATE
WHERE inc_assignment_group IS NOT NULL
GROUP BY 1, 2
