WITH policies AS (
    SELECT policy_name, targets: map(list(inc_priority), list(target_hours)) FROM sla_policies GROUP BY ALL
),
verdicts AS (
    SELECT
        policy_name,
        inc_assignment_group,
        meets: coalesce(hours <= targets[inc_priority], false),
        meets_today:
            coalesce(hours <= (SELECT targets FROM policies WHERE policy_name = 'current')[inc_priority], false)
    FROM (SELECT *, policy_name: unnest((SELECT list(policy_name) FROM policies)) FROM $staged_tickets)
    JOIN policies USING (policy_name)
    WHERE hours IS NOT NULL AND inc_assignment_group IS NOT NULL
)
SELECT
    policy_name,
    assignment_group: inc_assignment_group,
    applicable_count: count(*),
    met_count: count(*) FILTER (meets),
    sla_compliance_pct: (round(avg(1e4 * meets::INT)) / 100)::DECIMAL(18, 2),
    newly_missed: count(*) FILTER (meets_today AND NOT meets),
    newly_met: count(*) FILTER (meets AND NOT meets_today)
FROM verdicts
GROUP BY 1, 2
