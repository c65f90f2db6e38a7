WITH v AS (
    SELECT 'clerk' AS tbl, employee_id AS row_key, 'role' AS col, role AS old_value,
           CASE WHEN lower(trim(role)) IN ('secretary', 'manager', 'analyst', 'counsel', 'director')
                THEN lower(trim(role)) ELSE role END AS new_value FROM clerk
    UNION ALL
    SELECT 'vehicle', plate, 'vehicle_class', vehicle_class,
           CASE WHEN lower(trim(vehicle_class)) IN ('van', 'rigid', 'semi', 'road_train')
                THEN lower(trim(vehicle_class)) ELSE vehicle_class END FROM vehicle
    UNION ALL
    SELECT 'vehicle', plate, 'make', make,
           CASE WHEN upper(left(trim(make), 1)) || lower(substr(trim(make), 2)) IN ('Mercedes', 'Iveco', 'Scania', 'Daf')
                THEN upper(left(trim(make), 1)) || lower(substr(trim(make), 2)) ELSE make END FROM vehicle
    UNION ALL
    SELECT 'driver', employee_id, 'licence', licence,
           CASE WHEN upper(trim(licence)) IN ('B1', 'C1', 'C', 'CE') THEN upper(trim(licence)) ELSE licence END FROM driver
    UNION ALL
    SELECT 'contract', contract_id, 'contract_type', contract_type,
           CASE WHEN replace(lower(trim(contract_type)), '-', '_') IN ('permanent', 'fixed_term', 'part_time', 'apprentice')
                THEN replace(lower(trim(contract_type)), '-', '_') ELSE contract_type END FROM contract
)
SELECT DISTINCT tbl, row_key, col, old_value, new_value FROM v WHERE old_value IS NOT NULL AND new_value <> old_value
