SELECT
    *,
    position: row_number() OVER ranking,
    cumulative_incidents: (sum(incident_count) OVER ranking)::BIGINT,
    cumulative_pct: (round(1e4 * cumulative_incidents / sum(incident_count) OVER ()) / 100)::DECIMAL(18, 2)
FROM (
    SELECT configuration_item: inc_cmdb_ci, incident_count: count(DISTINCT inc_number)
    FROM $staged_tickets
    WHERE inc_cmdb_ci IS NOT NULL
    GROUP BY ALL
)
WINDOW ranking AS (ORDER BY incident_count DESC, configuration_item)
