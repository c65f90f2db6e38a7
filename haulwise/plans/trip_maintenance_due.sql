WITH s AS (SELECT plate, max(end_date) AS last_stay_end FROM maintenance WHERE end_date >= start_date GROUP BY plate),
h AS (SELECT DISTINCT plate, employee_id FROM driver)
SELECT v.plate, s.last_stay_end, count(t.departs_at) AS trips, coalesce(sum(t.km), 0)::BIGINT AS km
FROM (SELECT DISTINCT plate FROM vehicle) v
LEFT JOIN s ON s.plate = v.plate
LEFT JOIN h ON h.plate = v.plate
LEFT JOIN trip t ON t.driver_id = h.employee_id
    AND (s.last_stay_end IS NULL OR t.departs_at::DATE > s.last_stay_end)
GROUP BY v.plate, s.last_stay_end
