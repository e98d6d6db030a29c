WITH tickets AS $judged_tickets,
figures AS (
    SELECT
        "Total Records": count(*),
        "Unique Incidents": count(DISTINCT inc_number),
        "Date Range Start": min(created_date),
        "Date Range End": max(created_date),
        "Average Resolution Time (Hours)": (round(avg(micros) / 3.6e7) / 100)::DECIMAL(18, 2),
        "Median Resolution Time (Hours)": (round(median(micros) / 3.6e7) / 100)::DECIMAL(18, 2),
        "SLA Targets Met (%)": (round(avg(1e4 * met::INT)) / 100)::DECIMAL(18, 2),
        "Critical Priority (%)": (round(avg(if(priority_rank = 1, 1e4, 0))) / 100)::DECIMAL(18, 2),
        "High Priority (%)": (round(avg(if(priority_rank = 2, 1e4, 0))) / 100)::DECIMAL(18, 2),
        "Software Category (%)": (round(avg(if(inc_category = 'Software', 1e4, 0))) / 100)::DECIMAL(18, 2),
        "Hardware Category (%)":
            (round(avg(if(inc_category = 'Hardware-Infrastructure', 1e4, 0))) / 100)::DECIMAL(18, 2),
        "Closed Status (%)": (round(avg(1e4 * is_closed::INT)) / 100)::DECIMAL(18, 2),
        "Top Assignment Group":
            (SELECT inc_assignment_group FROM tickets GROUP BY 1 ORDER BY count(inc_assignment_group) DESC, 1 LIMIT 1),
        "Most Common Close Code":
            (SELECT inc_close_code FROM tickets GROUP BY 1 ORDER BY count(inc_close_code) DESC, 1 LIMIT 1)
    FROM tickets
)
SELECT *
FROM (SELECT COLUMNS(*)::VARCHAR FROM figures)
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
