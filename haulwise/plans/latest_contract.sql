SELECT employee_id, contract_id, replace(lower(trim(contract_type)), '-', '_') AS contract_type,
       term_years, start_date
FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY start_date DESC, contract_id DESC) AS rn
      FROM contract)
WHERE rn = 1
