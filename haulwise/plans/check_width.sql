SELECT DISTINCT tbl, row_key, rule FROM (
    SELECT 'employee' AS tbl, coalesce(CAST(employee_id AS VARCHAR), '') AS row_key, 'width:employee_id' AS rule FROM employee WHERE length(employee_id) > 16
    UNION ALL
    SELECT 'employee' AS tbl, coalesce(CAST(employee_id AS VARCHAR), '') AS row_key, 'width:first_name' AS rule FROM employee WHERE length(first_name) > 20
    UNION ALL
    SELECT 'employee' AS tbl, coalesce(CAST(employee_id AS VARCHAR), '') AS row_key, 'width:last_name' AS rule FROM employee WHERE length(last_name) > 20
    UNION ALL
    SELECT 'contract' AS tbl, coalesce(CAST(contract_id AS VARCHAR), '') AS row_key, 'width:contract_id' AS rule FROM contract WHERE length(contract_id) > 10
    UNION ALL
    SELECT 'contract' AS tbl, coalesce(CAST(contract_id AS VARCHAR), '') AS row_key, 'width:employee_id' AS rule FROM contract WHERE length(employee_id) > 16
    UNION ALL
    SELECT 'contract' AS tbl, coalesce(CAST(contract_id AS VARCHAR), '') AS row_key, 'width:contract_type' AS rule FROM contract WHERE length(contract_type) > 25
    UNION ALL
    SELECT 'payslip' AS tbl, coalesce(strftime(pay_date, '%Y-%m-%d'), '') || '|' || coalesce(CAST(contract_id AS VARCHAR), '') AS row_key, 'width:contract_id' AS rule FROM payslip WHERE length(contract_id) > 10
    UNION ALL
    SELECT 'clerk' AS tbl, coalesce(CAST(employee_id AS VARCHAR), '') AS row_key, 'width:employee_id' AS rule FROM clerk WHERE length(employee_id) > 16
    UNION ALL
    SELECT 'clerk' AS tbl, coalesce(CAST(employee_id AS VARCHAR), '') AS row_key, 'width:office_id' AS rule FROM clerk WHERE length(office_id) > 2
    UNION ALL
    SELECT 'clerk' AS tbl, coalesce(CAST(employee_id AS VARCHAR), '') AS row_key, 'width:badge' AS rule FROM clerk WHERE length(badge) > 5
    UNION ALL
    SELECT 'clerk' AS tbl, coalesce(CAST(employee_id AS VARCHAR), '') AS row_key, 'width:role' AS rule FROM clerk WHERE length(role) > 30
    UNION ALL
    SELECT 'vehicle' AS tbl, coalesce(CAST(plate AS VARCHAR), '') AS row_key, 'width:plate' AS rule FROM vehicle WHERE length(plate) > 7
    UNION ALL
    SELECT 'vehicle' AS tbl, coalesce(CAST(plate AS VARCHAR), '') AS row_key, 'width:vehicle_class' AS rule FROM vehicle WHERE length(vehicle_class) > 20
    UNION ALL
    SELECT 'vehicle' AS tbl, coalesce(CAST(plate AS VARCHAR), '') AS row_key, 'width:make' AS rule FROM vehicle WHERE length(make) > 10
    UNION ALL
    SELECT 'driver' AS tbl, coalesce(CAST(employee_id AS VARCHAR), '') AS row_key, 'width:employee_id' AS rule FROM driver WHERE length(employee_id) > 16
    UNION ALL
    SELECT 'driver' AS tbl, coalesce(CAST(employee_id AS VARCHAR), '') AS row_key, 'width:licence' AS rule FROM driver WHERE length(licence) > 3
    UNION ALL
    SELECT 'driver' AS tbl, coalesce(CAST(employee_id AS VARCHAR), '') AS row_key, 'width:licence_no' AS rule FROM driver WHERE length(licence_no) > 10
    UNION ALL
    SELECT 'driver' AS tbl, coalesce(CAST(employee_id AS VARCHAR), '') AS row_key, 'width:plate' AS rule FROM driver WHERE length(plate) > 7
    UNION ALL
    SELECT 'absence' AS tbl, coalesce(strftime(start_date, '%Y-%m-%d'), '') || '|' || coalesce(CAST(employee_id AS VARCHAR), '') AS row_key, 'width:employee_id' AS rule FROM absence WHERE length(employee_id) > 16
    UNION ALL
    SELECT 'absence' AS tbl, coalesce(strftime(start_date, '%Y-%m-%d'), '') || '|' || coalesce(CAST(employee_id AS VARCHAR), '') AS row_key, 'width:leave_type' AS rule FROM absence WHERE length(leave_type) > 30
    UNION ALL
    SELECT 'trip' AS tbl, coalesce(strftime(departs_at, '%Y-%m-%d %H:%M:%S'), '') || '|' || coalesce(CAST(driver_id AS VARCHAR), '') AS row_key, 'width:driver_id' AS rule FROM trip WHERE length(driver_id) > 16
    UNION ALL
    SELECT 'trip' AS tbl, coalesce(strftime(departs_at, '%Y-%m-%d %H:%M:%S'), '') || '|' || coalesce(CAST(driver_id AS VARCHAR), '') AS row_key, 'width:supplier_id' AS rule FROM trip WHERE length(supplier_id) > 11
    UNION ALL
    SELECT 'shipment' AS tbl, coalesce(CAST(tracking_id AS VARCHAR), '') AS row_key, 'width:tracking_id' AS rule FROM shipment WHERE length(tracking_id) > 10
    UNION ALL
    SELECT 'shipment' AS tbl, coalesce(CAST(tracking_id AS VARCHAR), '') AS row_key, 'width:driver_id' AS rule FROM shipment WHERE length(driver_id) > 16
    UNION ALL
    SELECT 'shipment' AS tbl, coalesce(CAST(tracking_id AS VARCHAR), '') AS row_key, 'width:consignee_id' AS rule FROM shipment WHERE length(consignee_id) > 11
    UNION ALL
    SELECT 'lot' AS tbl, coalesce(CAST(waybill AS VARCHAR), '') AS row_key, 'width:waybill' AS rule FROM lot WHERE length(waybill) > 10
    UNION ALL
    SELECT 'lot' AS tbl, coalesce(CAST(waybill AS VARCHAR), '') AS row_key, 'width:tracking_id' AS rule FROM lot WHERE length(tracking_id) > 10
    UNION ALL
    SELECT 'lot' AS tbl, coalesce(CAST(waybill AS VARCHAR), '') AS row_key, 'width:goods' AS rule FROM lot WHERE length(goods) > 30
    UNION ALL
    SELECT 'payslip' AS tbl, coalesce(strftime(pay_date, '%Y-%m-%d'), '') || '|' || coalesce(CAST(contract_id AS VARCHAR), '') AS row_key, 'width:amount' AS rule FROM payslip WHERE abs(round(amount)) > 9999
    UNION ALL
    SELECT 'payslip' AS tbl, coalesce(strftime(pay_date, '%Y-%m-%d'), '') || '|' || coalesce(CAST(contract_id AS VARCHAR), '') AS row_key, 'width:deductions' AS rule FROM payslip WHERE abs(round(deductions)) > 999
)
