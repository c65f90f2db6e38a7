SELECT DISTINCT v.plate, v.vehicle_class, v.make
FROM vehicle v WHERE NOT EXISTS (SELECT 1 FROM driver d WHERE d.plate = v.plate)
