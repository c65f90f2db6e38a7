SELECT DISTINCT tbl, row_key, rule FROM (
    SELECT 'office' AS tbl, coalesce(CAST(office_id AS VARCHAR), '') AS row_key, 'primary_key' AS rule FROM office WHERE office_id IS NOT NULL GROUP BY office_id HAVING count(*) >= 2
    UNION ALL
    SELECT 'employee' AS tbl, coalesce(CAST(employee_id AS VARCHAR), '') AS row_key, 'primary_key' AS rule FROM employee WHERE employee_id IS NOT NULL GROUP BY employee_id HAVING count(*) >= 2
    UNION ALL
    SELECT 'contract' AS tbl, coalesce(CAST(contract_id AS VARCHAR), '') AS row_key, 'primary_key' AS rule FROM contract WHERE contract_id IS NOT NULL GROUP BY contract_id HAVING count(*) >= 2
    UNION ALL
    SELECT 'payslip' AS tbl, coalesce(strftime(pay_date, '%Y-%m-%d'), '') || '|' || coalesce(CAST(contract_id AS VARCHAR), '') AS row_key, 'primary_key' AS rule FROM payslip WHERE pay_date IS NOT NULL AND contract_id IS NOT NULL GROUP BY pay_date, contract_id HAVING count(*) >= 2
    UNION ALL
    SELECT 'clerk' AS tbl, coalesce(CAST(employee_id AS VARCHAR), '') AS row_key, 'primary_key' AS rule FROM clerk WHERE employee_id IS NOT NULL GROUP BY employee_id HAVING count(*) >= 2
    UNION ALL
    SELECT 'vehicle' AS tbl, coalesce(CAST(plate AS VARCHAR), '') AS row_key, 'primary_key' AS rule FROM vehicle WHERE plate IS NOT NULL GROUP BY plate HAVING count(*) >= 2
    UNION ALL
    SELECT 'driver' AS tbl, coalesce(CAST(employee_id AS VARCHAR), '') AS row_key, 'primary_key' AS rule FROM driver WHERE employee_id IS NOT NULL GROUP BY employee_id HAVING count(*) >= 2
    UNION ALL
    SELECT 'absence' AS tbl, coalesce(strftime(start_date, '%Y-%m-%d'), '') || '|' || coalesce(CAST(employee_id AS VARCHAR), '') AS row_key, 'primary_key' AS rule FROM absence WHERE start_date IS NOT NULL AND employee_id IS NOT NULL GROUP BY start_date, employee_id HAVING count(*) >= 2
    UNION ALL
    SELECT 'attendance' AS tbl, coalesce(strftime(work_date, '%Y-%m-%d'), '') || '|' || coalesce(CAST(employee_id AS VARCHAR), '') AS row_key, 'primary_key' AS rule FROM attendance WHERE work_date IS NOT NULL AND employee_id IS NOT NULL GROUP BY work_date, employee_id HAVING count(*) >= 2
    UNION ALL
    SELECT 'trip' AS tbl, coalesce(strftime(departs_at, '%Y-%m-%d %H:%M:%S'), '') || '|' || coalesce(CAST(driver_id AS VARCHAR), '') AS row_key, 'primary_key' AS rule FROM trip WHERE departs_at IS NOT NULL AND driver_id IS NOT NULL GROUP BY departs_at, driver_id HAVING count(*) >= 2
    UNION ALL
    SELECT 'shipment' AS tbl, coalesce(CAST(tracking_id AS VARCHAR), '') AS row_key, 'primary_key' AS rule FROM shipment WHERE tracking_id IS NOT NULL GROUP BY tracking_id HAVING count(*) >= 2
    UNION ALL
    SELECT 'lot' AS tbl, coalesce(CAST(waybill AS VARCHAR), '') AS row_key, 'primary_key' AS rule FROM lot WHERE waybill IS NOT NULL GROUP BY waybill HAVING count(*) >= 2
)
