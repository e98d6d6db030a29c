WITH tickets AS $staged_tickets,
teams AS (SELECT inc_assignment_group, size: count(*), middle: median(closed_hours) FROM tickets GROUP BY ALL)
SELECT
    assignment_group: inc_assignment_group,
    assigned_to: inc_assigned_to,
    total_incidents: count(*),
    incidents_closed: count(*) FILTER (is_closed),
    incidents_open: count(*) FILTER (is_open),
    group_share_pct: (round(1e4 * count(*) / max(size)) / 100)::DECIMAL(18, 2),
    median_hours: median(closed_hours),
    group_median_hours: max(middle)
FROM tickets
JOIN teams USING (inc_assignment_group)
GROUP BY 1, 2
