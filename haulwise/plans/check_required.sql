SELECT DISTINCT tbl, row_key, rule FROM (
    SELECT 'office' AS tbl, coalesce(CAST(office_id AS VARCHAR), '') AS row_key, 'required:office_id' AS rule FROM office WHERE office_id IS NULL OR office_id = ''
    UNION ALL
    SELECT 'office' AS tbl, coalesce(CAST(office_id AS VARCHAR), '') AS row_key, 'required:floor_no' AS rule FROM office WHERE floor_no IS NULL
    UNION ALL
    SELECT 'office' AS tbl, coalesce(CAST(office_id AS VARCHAR), '') AS row_key, 'required:capacity' AS rule FROM office WHERE capacity IS NULL
    UNION ALL
    SELECT 'employee' AS tbl, coalesce(CAST(employee_id AS VARCHAR), '') AS row_key, 'required:employee_id' AS rule FROM employee WHERE employee_id IS NULL OR employee_id = ''
    UNION ALL
    SELECT 'employee' AS tbl, coalesce(CAST(employee_id AS VARCHAR), '') AS row_key, 'required:first_name' AS rule FROM employee WHERE first_name IS NULL OR first_name = ''
    UNION ALL
    SELECT 'employee' AS tbl, coalesce(CAST(employee_id AS VARCHAR), '') AS row_key, 'required:last_name' AS rule FROM employee WHERE last_name IS NULL OR last_name = ''
    UNION ALL
    SELECT 'employee' AS tbl, coalesce(CAST(employee_id AS VARCHAR), '') AS row_key, 'required:birth_date' AS rule FROM employee WHERE birth_date IS NULL
    UNION ALL
    SELECT 'contract' AS tbl, coalesce(CAST(contract_id AS VARCHAR), '') AS row_key, 'required:contract_id' AS rule FROM contract WHERE contract_id IS NULL OR contract_id = ''
    UNION ALL
    SELECT 'contract' AS tbl, coalesce(CAST(contract_id AS VARCHAR), '') AS row_key, 'required:employee_id' AS rule FROM contract WHERE employee_id IS NULL OR employee_id = ''
    UNION ALL
    SELECT 'contract' AS tbl, coalesce(CAST(contract_id AS VARCHAR), '') AS row_key, 'required:contract_type' AS rule FROM contract WHERE contract_type IS NULL OR contract_type = ''
    UNION ALL
    SELECT 'contract' AS tbl, coalesce(CAST(contract_id AS VARCHAR), '') AS row_key, 'required:start_date' AS rule FROM contract WHERE start_date IS NULL
    UNION ALL
    SELECT 'payslip' AS tbl, coalesce(strftime(pay_date, '%Y-%m-%d'), '') || '|' || coalesce(CAST(contract_id AS VARCHAR), '') AS row_key, 'required:pay_date' AS rule FROM payslip WHERE pay_date IS NULL
    UNION ALL
    SELECT 'payslip' AS tbl, coalesce(strftime(pay_date, '%Y-%m-%d'), '') || '|' || coalesce(CAST(contract_id AS VARCHAR), '') AS row_key, 'required:contract_id' AS rule FROM payslip WHERE contract_id IS NULL OR contract_id = ''
    UNION ALL
    SELECT 'payslip' AS tbl, coalesce(strftime(pay_date, '%Y-%m-%d'), '') || '|' || coalesce(CAST(contract_id AS VARCHAR), '') AS row_key, 'required:amount' AS rule FROM payslip WHERE amount IS NULL
    UNION ALL
    SELECT 'payslip' AS tbl, coalesce(strftime(pay_date, '%Y-%m-%d'), '') || '|' || coalesce(CAST(contract_id AS VARCHAR), '') AS row_key, 'required:deductions' AS rule FROM payslip WHERE deductions IS NULL
    UNION ALL
    SELECT 'clerk' AS tbl, coalesce(CAST(employee_id AS VARCHAR), '') AS row_key, 'required:employee_id' AS rule FROM clerk WHERE employee_id IS NULL OR employee_id = ''
    UNION ALL
    SELECT 'clerk' AS tbl, coalesce(CAST(employee_id AS VARCHAR), '') AS row_key, 'required:office_id' AS rule FROM clerk WHERE office_id IS NULL OR office_id = ''
    UNION ALL
    SELECT 'clerk' AS tbl, coalesce(CAST(employee_id AS VARCHAR), '') AS row_key, 'required:badge' AS rule FROM clerk WHERE badge IS NULL OR badge = ''
    UNION ALL
    SELECT 'clerk' AS tbl, coalesce(CAST(employee_id AS VARCHAR), '') AS row_key, 'required:role' AS rule FROM clerk WHERE role IS NULL OR role = ''
    UNION ALL
    SELECT 'vehicle' AS tbl, coalesce(CAST(plate AS VARCHAR), '') AS row_key, 'required:plate' AS rule FROM vehicle WHERE plate IS NULL OR plate = ''
    UNION ALL
    SELECT 'vehicle' AS tbl, coalesce(CAST(plate AS VARCHAR), '') AS row_key, 'required:cost' AS rule FROM vehicle WHERE cost IS NULL
    UNION ALL
    SELECT 'vehicle' AS tbl, coalesce(CAST(plate AS VARCHAR), '') AS row_key, 'required:payload' AS rule FROM vehicle WHERE payload IS NULL
    UNION ALL
    SELECT 'vehicle' AS tbl, coalesce(CAST(plate AS VARCHAR), '') AS row_key, 'required:vehicle_class' AS rule FROM vehicle WHERE vehicle_class IS NULL OR vehicle_class = ''
    UNION ALL
    SELECT 'vehicle' AS tbl, coalesce(CAST(plate AS VARCHAR), '') AS row_key, 'required:make' AS rule FROM vehicle WHERE make IS NULL OR make = ''
    UNION ALL
    SELECT 'driver' AS tbl, coalesce(CAST(employee_id AS VARCHAR), '') AS row_key, 'required:employee_id' AS rule FROM driver WHERE employee_id IS NULL OR employee_id = ''
    UNION ALL
    SELECT 'driver' AS tbl, coalesce(CAST(employee_id AS VARCHAR), '') AS row_key, 'required:licence' AS rule FROM driver WHERE licence IS NULL OR licence = ''
    UNION ALL
    SELECT 'driver' AS tbl, coalesce(CAST(employee_id AS VARCHAR), '') AS row_key, 'required:licence_no' AS rule FROM driver WHERE licence_no IS NULL OR licence_no = ''
    UNION ALL
    SELECT 'driver' AS tbl, coalesce(CAST(employee_id AS VARCHAR), '') AS row_key, 'required:plate' AS rule FROM driver WHERE plate IS NULL OR plate = ''
    UNION ALL
    SELECT 'absence' AS tbl, coalesce(strftime(start_date, '%Y-%m-%d'), '') || '|' || coalesce(CAST(employee_id AS VARCHAR), '') AS row_key, 'required:start_date' AS rule FROM absence WHERE start_date IS NULL
    UNION ALL
    SELECT 'absence' AS tbl, coalesce(strftime(start_date, '%Y-%m-%d'), '') || '|' || coalesce(CAST(employee_id AS VARCHAR), '') AS row_key, 'required:employee_id' AS rule FROM absence WHERE employee_id IS NULL OR employee_id = ''
    UNION ALL
    SELECT 'absence' AS tbl, coalesce(strftime(start_date, '%Y-%m-%d'), '') || '|' || coalesce(CAST(employee_id AS VARCHAR), '') AS row_key, 'required:end_date' AS rule FROM absence WHERE end_date IS NULL
    UNION ALL
    SELECT 'attendance' AS tbl, coalesce(strftime(work_date, '%Y-%m-%d'), '') || '|' || coalesce(CAST(employee_id AS VARCHAR), '') AS row_key, 'required:work_date' AS rule FROM attendance WHERE work_date IS NULL
    UNION ALL
    SELECT 'attendance' AS tbl, coalesce(strftime(work_date, '%Y-%m-%d'), '') || '|' || coalesce(CAST(employee_id AS VARCHAR), '') AS row_key, 'required:employee_id' AS rule FROM attendance WHERE employee_id IS NULL OR employee_id = ''
    UNION ALL
    SELECT 'trip' AS tbl, coalesce(strftime(departs_at, '%Y-%m-%d %H:%M:%S'), '') || '|' || coalesce(CAST(driver_id AS VARCHAR), '') AS row_key, 'required:departs_at' AS rule FROM trip WHERE departs_at IS NULL
    UNION ALL
    SELECT 'trip' AS tbl, coalesce(strftime(departs_at, '%Y-%m-%d %H:%M:%S'), '') || '|' || coalesce(CAST(driver_id AS VARCHAR), '') AS row_key, 'required:driver_id' AS rule FROM trip WHERE driver_id IS NULL OR driver_id = ''
    UNION ALL
    SELECT 'trip' AS tbl, coalesce(strftime(departs_at, '%Y-%m-%d %H:%M:%S'), '') || '|' || coalesce(CAST(driver_id AS VARCHAR), '') AS row_key, 'required:supplier_id' AS rule FROM trip WHERE supplier_id IS NULL OR supplier_id = ''
    UNION ALL
    SELECT 'trip' AS tbl, coalesce(strftime(departs_at, '%Y-%m-%d %H:%M:%S'), '') || '|' || coalesce(CAST(driver_id AS VARCHAR), '') AS row_key, 'required:km' AS rule FROM trip WHERE km IS NULL
    UNION ALL
    SELECT 'trip' AS tbl, coalesce(strftime(departs_at, '%Y-%m-%d %H:%M:%S'), '') || '|' || coalesce(CAST(driver_id AS VARCHAR), '') AS row_key, 'required:stops' AS rule FROM trip WHERE stops IS NULL
    UNION ALL
    SELECT 'trip' AS tbl, coalesce(strftime(departs_at, '%Y-%m-%d %H:%M:%S'), '') || '|' || coalesce(CAST(driver_id AS VARCHAR), '') AS row_key, 'required:hours' AS rule FROM trip WHERE hours IS NULL
    UNION ALL
    SELECT 'shipment' AS tbl, coalesce(CAST(tracking_id AS VARCHAR), '') AS row_key, 'required:tracking_id' AS rule FROM shipment WHERE tracking_id IS NULL OR tracking_id = ''
    UNION ALL
    SELECT 'shipment' AS tbl, coalesce(CAST(tracking_id AS VARCHAR), '') AS row_key, 'required:departs_at' AS rule FROM shipment WHERE departs_at IS NULL
    UNION ALL
    SELECT 'shipment' AS tbl, coalesce(CAST(tracking_id AS VARCHAR), '') AS row_key, 'required:driver_id' AS rule FROM shipment WHERE driver_id IS NULL OR driver_id = ''
    UNION ALL
    SELECT 'shipment' AS tbl, coalesce(CAST(tracking_id AS VARCHAR), '') AS row_key, 'required:delivers_at' AS rule FROM shipment WHERE delivers_at IS NULL
    UNION ALL
    SELECT 'shipment' AS tbl, coalesce(CAST(tracking_id AS VARCHAR), '') AS row_key, 'required:consignee_id' AS rule FROM shipment WHERE consignee_id IS NULL OR consignee_id = ''
    UNION ALL
    SELECT 'lot' AS tbl, coalesce(CAST(waybill AS VARCHAR), '') AS row_key, 'required:waybill' AS rule FROM lot WHERE waybill IS NULL OR waybill = ''
    UNION ALL
    SELECT 'lot' AS tbl, coalesce(CAST(waybill AS VARCHAR), '') AS row_key, 'required:tracking_id' AS rule FROM lot WHERE tracking_id IS NULL OR tracking_id = ''
    UNION ALL
    SELECT 'lot' AS tbl, coalesce(CAST(waybill AS VARCHAR), '') AS row_key, 'required:weight' AS rule FROM lot WHERE weight IS NULL OR weight = ''
)
