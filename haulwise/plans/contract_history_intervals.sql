WITH pairs AS (
    SELECT employee_id, contract_id, start_date AS valid_from,
           replace(lower(trim(contract_type)), '-', '_') AS contract_type,
           row_number() OVER (PARTITION BY employee_id, contract_id
                              ORDER BY start_date, replace(lower(trim(contract_type)), '-', '_')) AS rn
    FROM (SELECT DISTINCT * FROM contract)
),
firsts AS (SELECT * FROM pairs WHERE rn = 1)
SELECT employee_id, contract_id, contract_type, valid_from,
       (lead(valid_from) OVER w - 1)::DATE AS valid_to,
       lead(valid_from) OVER w IS NULL AS is_current
FROM firsts
WINDOW w AS (PARTITION BY employee_id ORDER BY valid_from, contract_id)
