WITH p AS (SELECT DISTINCT * FROM payslip),
owners AS (SELECT DISTINCT contract_id, employee_id FROM contract),
cr AS (SELECT DISTINCT employee_id, lower(trim(role)) AS role, CASE lower(trim(role)) WHEN 'director' THEN 3000 WHEN 'counsel' THEN 2300 WHEN 'analyst' THEN 1950
                               WHEN 'manager' THEN 1300 WHEN 'secretary' THEN 1200 END AS fl FROM clerk),
pick AS (SELECT o.contract_id, cr.role, cr.fl,
                row_number() OVER (PARTITION BY o.contract_id ORDER BY cr.fl DESC NULLS LAST, cr.role DESC) AS rn
         FROM owners o JOIN cr ON cr.employee_id = o.employee_id),
sf AS (SELECT p.*, pk.role, CASE WHEN pk.contract_id IS NULL THEN 1200 ELSE pk.fl END::BIGINT AS pay_floor
       FROM p LEFT JOIN (SELECT * FROM pick WHERE rn = 1) pk ON pk.contract_id = p.contract_id)
SELECT pay_date, contract_id, amount, deductions, role, pay_floor,
       NOT coalesce(round(amount) < pay_floor, false) AS accepted,
       CASE WHEN round(amount) < pay_floor THEN 'below_floor' END AS reason
FROM sf
