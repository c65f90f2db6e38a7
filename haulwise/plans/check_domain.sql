SELECT DISTINCT tbl, row_key, rule FROM (
    SELECT 'vehicle' AS tbl, coalesce(CAST(plate AS VARCHAR), '') AS row_key, 'domain:vehicle_class' AS rule FROM vehicle WHERE lower(vehicle_class) NOT IN ('van', 'rigid', 'semi', 'road_train')
    UNION ALL
    SELECT 'vehicle' AS tbl, coalesce(CAST(plate AS VARCHAR), '') AS row_key, 'domain:make' AS rule FROM vehicle WHERE upper(left(make, 1)) || lower(substr(make, 2)) NOT IN ('Mercedes', 'Iveco', 'Scania', 'Daf')
    UNION ALL
    SELECT 'clerk' AS tbl, coalesce(CAST(employee_id AS VARCHAR), '') AS row_key, 'domain:role' AS rule FROM clerk WHERE lower(role) NOT IN ('secretary', 'manager', 'analyst', 'counsel', 'director')
    UNION ALL
    SELECT 'driver' AS tbl, coalesce(CAST(employee_id AS VARCHAR), '') AS row_key, 'domain:licence' AS rule FROM driver WHERE upper(licence) NOT IN ('B1', 'C1', 'C', 'CE')
)
