WITH r AS (SELECT DISTINCT * FROM payslip
           WHERE year(pay_date) = 2022 AND month(pay_date) IN (6, 12)),
b AS (SELECT pay_date, contract_id, round(amount)::BIGINT AS old_amount,
             round(round(amount) * 1.3)::BIGINT AS raised FROM r)
SELECT pay_date, contract_id, old_amount, CASE WHEN raised <= 9999 THEN raised END AS new_amount,
       CASE WHEN raised > 9999 THEN 'overflow' ELSE 'raised' END AS status
FROM b
