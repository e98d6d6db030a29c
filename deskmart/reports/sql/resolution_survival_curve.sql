WITH steps AS (
    SELECT
        priority_level,
        waited: if(is_closed, micros, epoch_us(TIMESTAMP '2024-02-01') - epoch_us(inc_sys_created_on)),
        tickets: count(*),
        resolved: count(*) FILTER (is_closed),
        at_risk: sum(count(*)) OVER (PARTITION BY priority_level ORDER BY waited DESC)
    FROM $staged_tickets
    WHERE (is_closed OR is_open) AND waited >= 0
    GROUP BY 1, 2
)
SELECT
    priority_level,
    limit_hours,
    resolved_count: sum(if(waited <= limit_hours * 3.6e9, resolved, 0))::BIGINT,
    remaining_count: sum(if(waited > limit_hours * 3.6e9, tickets, 0))::BIGINT,
    unresolved_share: product(if(waited <= limit_hours * 3.6e9, 1 - resolved / at_risk, 1))
FROM (SELECT *, limit_hours: unnest([1, 4, 24, 72, 168, 720]) FROM steps)
GROUP BY ALL
