WITH staged AS $staged_tickets
SELECT relation: 'raw', row_count: count(*), ticket_rows: count(*) FROM raw_tickets
UNION ALL SELECT 'staging', count(*), count(*) FROM staged
UNION ALL SELECT 'incident_summary', count(*), count(*) FROM staged
UNION ALL SELECT 'daily_kpis', count(DISTINCT created_date), count(*) FROM staged
UNION ALL SELECT 'group_performance', count(*), coalesce(sum(total_assigned_incidents), 0)::BIGINT
FROM $group_performance_mart
