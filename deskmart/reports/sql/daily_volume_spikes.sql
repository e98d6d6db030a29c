WITH days AS (
    SELECT category: inc_category, created_date, incident_count: count(DISTINCT inc_number)
    FROM $staged_tickets
    GROUP BY ALL
)
SELECT
    this.category,
    this.created_date,
    this.incident_count,
    baseline_mean: avg(coalesce(earlier.incident_count, 0)),
    baseline_stddev: stddev_samp(coalesce(earlier.incident_count, 0))
FROM (SELECT *, weeks_ago: unnest(range(1, 9))::INT FROM days) AS this
LEFT JOIN days AS earlier
    ON earlier.category IS NOT DISTINCT FROM this.category AND earlier.created_date = this.created_date - 7 * weeks_ago
WHERE this.created_date >= (SELECT min(created_date) + 56 FROM days) AND this.incident_count >= 5
GROUP BY 1, 2, 3
HAVING this.incident_count > round(baseline_mean + 3 * baseline_stddev, 9)
