-- The summary rows of the thirty days before the as-of date.
SELECT * FROM $incident_summary_mart WHERE created_date BETWEEN '2024-01-02' AND '2024-01-31'
