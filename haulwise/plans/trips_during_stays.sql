WITH days AS (
    SELECT t.departs_at, t.driver_id, d.plate,
           unnest(generate_series(t.departs_at::DATE, (t.departs_at + to_hours(t.hours))::DATE, INTERVAL 1 DAY)) AS day
    FROM trip t JOIN (SELECT DISTINCT employee_id, plate FROM driver) d ON d.employee_id = t.driver_id
)
SELECT departs_at, driver_id, invoice_id, days.plate, count(DISTINCT day) AS clash_days
FROM days JOIN maintenance m ON m.plate = days.plate AND day BETWEEN m.start_date AND m.end_date
GROUP BY departs_at, driver_id, invoice_id, days.plate
