SELECT *, row_count: count(*), agrees: model_status = expected_status
FROM (
    SELECT
        inc_priority,
        model_status: if(hours IS NULL, 'Unknown', if(met, 'Met', 'Missed')),
        expected_status: if(hours IS NULL, 'Unknown', if(hours <= target_hours, 'Met', 'Missed'))
    FROM $staged_tickets
    LEFT JOIN (FROM sla_policies WHERE policy_name = 'current') USING (inc_priority)
)
GROUP BY ALL
