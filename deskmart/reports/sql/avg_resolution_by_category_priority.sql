SELECT inc_category, inc_priority, avg_resolution_seconds: avg(micros) / 1e6 FROM $judged_tickets GROUP BY ALL
