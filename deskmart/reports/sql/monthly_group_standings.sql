WITH standings AS (
    SELECT
        month_start: date_trunc('month', created_date)::DATE,
        assignment_group: inc_assignment_group,
        total_incidents: count(*),
        sla_compliance_pct: coalesce(round(avg(1e4 * met::INT)) / 100, 0)::DECIMAL(18, 2),
        sla_rank: row_number() OVER (
            PARTITION BY month_start ORDER BY sla_compliance_pct DESC, total_incidents DESC, assignment_group)
    FROM $staged_tickets
    WHERE inc_assignment_group IS NOT NULL
    GROUP BY 1, 2
    HAVING count(*) >= 5
)
SELECT this.*, places_gained: earlier.sla_rank - this.sla_rank
FROM standings AS this
LEFT JOIN standings AS earlier
    ON earlier.assignment_group = this.assignment_group AND earlier.month_start + INTERVAL 1 MONTH = this.month_start
