SELECT DISTINCT tbl, row_key, rule FROM (
    SELECT 'contract' AS tbl, coalesce(CAST(contract_id AS VARCHAR), '') AS row_key, 'date_floor:start_date' AS rule FROM contract WHERE start_date <= DATE '1990-01-01'
    UNION ALL
    SELECT 'attendance' AS tbl, coalesce(strftime(work_date, '%Y-%m-%d'), '') || '|' || coalesce(CAST(employee_id AS VARCHAR), '') AS row_key, 'date_floor:work_date' AS rule FROM attendance WHERE work_date <= DATE '1990-01-01'
)
