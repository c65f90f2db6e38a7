SELECT DISTINCT d.employee_id, d.licence_no, d.plate
FROM driver d WHERE EXISTS (SELECT 1 FROM vehicle v WHERE v.plate = d.plate)
