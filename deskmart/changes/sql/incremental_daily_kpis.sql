-- A full rebuild of the daily mart from the merged tickets.
WITH merged AS $ticket_changes_merge
SELECT
    created_date, total_incidents, incidents_closed, incidents_open, COLUMNS('^(median|p90)_'), sla_compliance_pct
FROM (WITH raw_tickets AS (FROM merged) FROM $daily_kpis_mart)
