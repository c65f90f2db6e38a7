SELECT DISTINCT tbl, row_key, rule FROM (
    SELECT 'clerk' AS tbl, employee_id AS row_key, 'unique:badge' AS rule FROM clerk x WHERE badge IS NOT NULL AND employee_id IS NOT NULL AND EXISTS (SELECT 1 FROM clerk y WHERE y.badge = x.badge AND y.employee_id <> x.employee_id)
    UNION ALL
    SELECT 'driver' AS tbl, employee_id AS row_key, 'unique:licence_no' AS rule FROM driver x WHERE licence_no IS NOT NULL AND employee_id IS NOT NULL AND EXISTS (SELECT 1 FROM driver y WHERE y.licence_no = x.licence_no AND y.employee_id <> x.employee_id)
    UNION ALL
    SELECT 'driver' AS tbl, employee_id AS row_key, 'unique:plate' AS rule FROM driver x WHERE plate IS NOT NULL AND employee_id IS NOT NULL AND EXISTS (SELECT 1 FROM driver y WHERE y.plate = x.plate AND y.employee_id <> x.employee_id)
)
