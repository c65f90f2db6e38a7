WITH p AS (SELECT DISTINCT pay_date, contract_id FROM payslip),
c AS (SELECT DISTINCT contract_id, employee_id, start_date FROM contract),
booked AS (SELECT p.pay_date, p.contract_id, c.employee_id, c.start_date AS booked_start
           FROM p JOIN c ON c.contract_id = p.contract_id),
flagged AS (SELECT b.* FROM booked b
            WHERE EXISTS (SELECT 1 FROM c c2 WHERE c2.employee_id = b.employee_id
                          AND c2.start_date > b.booked_start AND c2.start_date <= b.pay_date)),
cur AS (SELECT f.pay_date, f.contract_id, f.employee_id, c.contract_id AS current_contract_id,
               row_number() OVER (PARTITION BY f.pay_date, f.contract_id, f.employee_id, f.booked_start
                                  ORDER BY c.start_date DESC, c.contract_id DESC) AS rn
        FROM flagged f JOIN c ON c.employee_id = f.employee_id AND c.start_date <= f.pay_date)
SELECT DISTINCT pay_date, contract_id, employee_id, current_contract_id FROM cur WHERE rn = 1
