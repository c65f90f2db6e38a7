SELECT DISTINCT tbl, row_key, rule FROM (
    SELECT 'absence' AS tbl, coalesce(strftime(x.start_date, '%Y-%m-%d'), '') || '|' || coalesce(CAST(x.employee_id AS VARCHAR), '') AS row_key, 'foreign_key:employee_id' AS rule FROM absence x WHERE x.employee_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employee p WHERE p.employee_id = x.employee_id)
    UNION ALL
    SELECT 'clerk' AS tbl, coalesce(CAST(x.employee_id AS VARCHAR), '') AS row_key, 'foreign_key:employee_id' AS rule FROM clerk x WHERE x.employee_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employee p WHERE p.employee_id = x.employee_id)
    UNION ALL
    SELECT 'contract' AS tbl, coalesce(CAST(x.contract_id AS VARCHAR), '') AS row_key, 'foreign_key:employee_id' AS rule FROM contract x WHERE x.employee_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employee p WHERE p.employee_id = x.employee_id)
    UNION ALL
    SELECT 'driver' AS tbl, coalesce(CAST(x.employee_id AS VARCHAR), '') AS row_key, 'foreign_key:employee_id' AS rule FROM driver x WHERE x.employee_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employee p WHERE p.employee_id = x.employee_id)
    UNION ALL
    SELECT 'clerk' AS tbl, coalesce(CAST(x.employee_id AS VARCHAR), '') AS row_key, 'foreign_key:office_id' AS rule FROM clerk x WHERE x.office_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM office p WHERE p.office_id = x.office_id)
    UNION ALL
    SELECT 'payslip' AS tbl, coalesce(strftime(x.pay_date, '%Y-%m-%d'), '') || '|' || coalesce(CAST(x.contract_id AS VARCHAR), '') AS row_key, 'foreign_key:contract_id' AS rule FROM payslip x WHERE x.contract_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM contract p WHERE p.contract_id = x.contract_id)
    UNION ALL
    SELECT 'driver' AS tbl, coalesce(CAST(x.employee_id AS VARCHAR), '') AS row_key, 'foreign_key:plate' AS rule FROM driver x WHERE x.plate IS NOT NULL AND NOT EXISTS (SELECT 1 FROM vehicle p WHERE p.plate = x.plate)
    UNION ALL
    SELECT 'attendance' AS tbl, coalesce(strftime(x.work_date, '%Y-%m-%d'), '') || '|' || coalesce(CAST(x.employee_id AS VARCHAR), '') AS row_key, 'foreign_key:employee_id' AS rule FROM attendance x WHERE x.employee_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clerk p WHERE p.employee_id = x.employee_id)
    UNION ALL
    SELECT 'trip' AS tbl, coalesce(strftime(x.departs_at, '%Y-%m-%d %H:%M:%S'), '') || '|' || coalesce(CAST(x.driver_id AS VARCHAR), '') AS row_key, 'foreign_key:driver_id' AS rule FROM trip x WHERE x.driver_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM driver p WHERE p.employee_id = x.driver_id)
    UNION ALL
    SELECT 'shipment' AS tbl, coalesce(CAST(x.tracking_id AS VARCHAR), '') AS row_key, 'foreign_key:departs_at,driver_id' AS rule FROM shipment x WHERE x.departs_at IS NOT NULL AND x.driver_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM trip p WHERE p.departs_at = x.departs_at AND p.driver_id = x.driver_id)
    UNION ALL
    SELECT 'lot' AS tbl, coalesce(CAST(x.waybill AS VARCHAR), '') AS row_key, 'foreign_key:tracking_id' AS rule FROM lot x WHERE x.tracking_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shipment p WHERE p.tracking_id = x.tracking_id)
)
