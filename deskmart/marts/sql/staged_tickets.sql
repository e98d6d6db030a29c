-- The judged rows that have a number and a creation time.
SELECT * FROM $judged_tickets WHERE inc_number IS NOT NULL AND created_date IS NOT NULL
