WITH r AS (SELECT DISTINCT employee_id, licence, licence_no, plate FROM driver),
vc AS (SELECT plate, min(lower(trim(vehicle_class))) AS vehicle_class FROM vehicle GROUP BY plate),
j AS (SELECT r.*, vc.vehicle_class, CASE WHEN vc.plate IS NULL THEN 'unknown_plate'
            WHEN vc.vehicle_class = 'rigid' AND upper(trim(r.licence)) = 'B1' THEN 'licence_class'
            WHEN vc.vehicle_class = 'semi' AND upper(trim(r.licence)) IN ('B1', 'C1') THEN 'licence_class'
            WHEN vc.vehicle_class = 'road_train' AND upper(trim(r.licence)) IS DISTINCT FROM 'CE' THEN 'licence_class'
       END AS reason FROM r LEFT JOIN vc ON vc.plate = r.plate)
SELECT employee_id, licence, licence_no, plate, vehicle_class, reason IS NULL AS accepted, reason FROM j
