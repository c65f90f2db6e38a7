SELECT DISTINCT tbl, row_key, rule FROM (
    SELECT 'employee' AS tbl, coalesce(CAST(employee_id AS VARCHAR), '') AS row_key, 'pattern:employee_id' AS rule FROM employee WHERE NOT regexp_full_match(employee_id, '[A-Z]{6}[0-9]{2}[A-Z][0-9]{2}[A-Z][0-9]{3}[A-Z]')
    UNION ALL
    SELECT 'clerk' AS tbl, coalesce(CAST(employee_id AS VARCHAR), '') AS row_key, 'pattern:employee_id' AS rule FROM clerk WHERE NOT regexp_full_match(employee_id, '[A-Z]{6}[0-9]{2}[A-Z][0-9]{2}[A-Z][0-9]{3}[A-Z]')
    UNION ALL
    SELECT 'contract' AS tbl, coalesce(CAST(contract_id AS VARCHAR), '') AS row_key, 'pattern:employee_id' AS rule FROM contract WHERE NOT regexp_full_match(employee_id, '[A-Z]{6}[0-9]{2}[A-Z][0-9]{2}[A-Z][0-9]{3}[A-Z]')
    UNION ALL
    SELECT 'driver' AS tbl, coalesce(CAST(employee_id AS VARCHAR), '') AS row_key, 'pattern:employee_id' AS rule FROM driver WHERE NOT regexp_full_match(employee_id, '[A-Z]{6}[0-9]{2}[A-Z][0-9]{2}[A-Z][0-9]{3}[A-Z]')
    UNION ALL
    SELECT 'attendance' AS tbl, coalesce(strftime(work_date, '%Y-%m-%d'), '') || '|' || coalesce(CAST(employee_id AS VARCHAR), '') AS row_key, 'pattern:employee_id' AS rule FROM attendance WHERE NOT regexp_full_match(employee_id, '[A-Z]{6}[0-9]{2}[A-Z][0-9]{2}[A-Z][0-9]{3}[A-Z]')
    UNION ALL
    SELECT 'trip' AS tbl, coalesce(strftime(departs_at, '%Y-%m-%d %H:%M:%S'), '') || '|' || coalesce(CAST(driver_id AS VARCHAR), '') AS row_key, 'pattern:driver_id' AS rule FROM trip WHERE NOT regexp_full_match(driver_id, '[A-Z]{6}[0-9]{2}[A-Z][0-9]{2}[A-Z][0-9]{3}[A-Z]')
    UNION ALL
    SELECT 'vehicle' AS tbl, coalesce(CAST(plate AS VARCHAR), '') AS row_key, 'pattern:plate' AS rule FROM vehicle WHERE NOT regexp_full_match(plate, '[A-Z]{2}[0-9]{3}[A-Z]{2}')
    UNION ALL
    SELECT 'driver' AS tbl, coalesce(CAST(employee_id AS VARCHAR), '') AS row_key, 'pattern:plate' AS rule FROM driver WHERE NOT regexp_full_match(plate, '[A-Z]{2}[0-9]{3}[A-Z]{2}')
    UNION ALL
    SELECT 'contract' AS tbl, coalesce(CAST(contract_id AS VARCHAR), '') AS row_key, 'pattern:contract_id' AS rule FROM contract WHERE NOT regexp_full_match(contract_id, '[A-Z]{3}[0-9]{7}')
    UNION ALL
    SELECT 'payslip' AS tbl, coalesce(strftime(pay_date, '%Y-%m-%d'), '') || '|' || coalesce(CAST(contract_id AS VARCHAR), '') AS row_key, 'pattern:contract_id' AS rule FROM payslip WHERE NOT regexp_full_match(contract_id, '[A-Z]{3}[0-9]{7}')
    UNION ALL
    SELECT 'driver' AS tbl, coalesce(CAST(employee_id AS VARCHAR), '') AS row_key, 'pattern:licence_no' AS rule FROM driver WHERE NOT regexp_full_match(licence_no, '[A-Z]{2}[0-9]{7}[A-Z]')
    UNION ALL
    SELECT 'lot' AS tbl, coalesce(CAST(waybill AS VARCHAR), '') AS row_key, 'pattern:waybill' AS rule FROM lot WHERE NOT regexp_full_match(waybill, '[A-Z]{4}[0-9]{6}')
)
