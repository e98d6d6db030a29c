WITH raw_tickets AS $extract_sheet_to_csv,
extracted AS (FROM sheet_rows WHERE sheet_name = 'Raw Data')
SELECT
    extracted_rows: (SELECT count(*) FROM extracted),
    rejected_rows: (SELECT count(*) FROM extracted) - (SELECT count(*) FROM raw_tickets),
    raw_rows: (SELECT count(*) FROM raw_tickets),
    duplicate_numbers: (SELECT count(*) FROM $duplicate_ticket_report),
    outlier_rows: (SELECT count(*) FROM $resolution_outlier_tickets),
    staging_rows: count(*),
    summary_rows: count(*),
    daily_rows: count(DISTINCT created_date),
    group_rows: (SELECT count(*) FROM $group_performance_mart),
    closed_incidents: count(*) FILTER (is_closed)
FROM $staged_tickets
