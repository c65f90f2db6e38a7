SELECT s.departs_at, s.driver_id
FROM (SELECT DISTINCT * FROM shipment) s
WHERE EXISTS (SELECT 1 FROM trip t WHERE t.departs_at = s.departs_at AND t.driver_id = s.driver_id)
