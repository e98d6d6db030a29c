-- Every whole week holds forty working hours; the days that are left are added up one by one.
SELECT
    incident_number: inc_number,
    created_at: inc_sys_created_on,
    resolved_at: inc_resolved_at,
    elapsed_hours: hours,
    working_hours: if(hours >= 0, 40 * weeks + list_sum([
        greatest(0, epoch_us(least(inc_resolved_at, day + TIME '17:00')) - epoch_us(greatest(rest, day + TIME '09:00')))
        FOR day IN [rest::DATE + n::INT FOR n IN range(8)]
        IF isodow(day) <= 5
    ]) / 3.6e9, NULL),
    working_days: working_hours / 8
FROM (
    SELECT *, weeks: micros // 604800000000, rest: inc_sys_created_on + to_weeks(weeks::INT)
    FROM $staged_tickets
    WHERE hours IS NOT NULL
)
