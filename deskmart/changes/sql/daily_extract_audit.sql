WITH changes AS $ordered_changes,
delivered AS (
    SELECT inc_number, extract_date, last_step: max(step), deletes: arg_max(is_deleted, step) FROM changes GROUP BY ALL
),
effects AS (
    SELECT
        this.extract_date,
        effect: CASE
            WHEN max(earlier.step) > last_step THEN 'outdated'
            WHEN deletes THEN 'deleted'
            WHEN coalesce(
                NOT arg_max(earlier.is_deleted, earlier.step), this.inc_number IN (SELECT inc_number FROM raw_tickets)
            ) THEN 'updated'
            ELSE 'inserted'
        END
    FROM delivered AS this
    LEFT JOIN changes AS earlier ON earlier.inc_number = this.inc_number AND earlier.extract_date < this.extract_date
    GROUP BY this.inc_number, this.extract_date, last_step, deletes
)
SELECT
    extract_date,
    delivered_rows,
    unnumbered_rows,
    inserted_tickets: count(*) FILTER (effect = 'inserted'),
    updated_tickets: count(*) FILTER (effect = 'updated'),
    deleted_tickets: count(*) FILTER (effect = 'deleted'),
    outdated_tickets: count(*) FILTER (effect = 'outdated')
FROM (
    SELECT extract_date, delivered_rows: count(*), unnumbered_rows: count(*) - count(inc_number)
    FROM ticket_changes
    GROUP BY ALL
)
LEFT JOIN effects USING (extract_date)
GROUP BY ALL
