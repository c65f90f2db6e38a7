WITH names AS (SELECT employee_id, lower(trim(first_name)) AS first_name, lower(trim(last_name)) AS last_name
               FROM employee),
requests AS (SELECT DISTINCT first_name, last_name FROM names),
people AS (SELECT DISTINCT n.* FROM names n WHERE n.employee_id IN (SELECT employee_id FROM clerk)),
picks AS (SELECT p.first_name, p.last_name, p.employee_id,
                 replace(lower(trim(c.contract_type)), '-', '_') AS ctype,
                 row_number() OVER (PARTITION BY p.first_name, p.last_name
                                    ORDER BY c.start_date DESC, c.contract_id DESC, p.employee_id DESC) AS rn
          FROM people p JOIN contract c ON c.employee_id = p.employee_id),
roles AS (SELECT employee_id, min(lower(trim(role))) AS role FROM clerk GROUP BY employee_id)
SELECT q.first_name, q.last_name, pk.employee_id,
       CASE WHEN pk.employee_id IS NULL THEN 'not_found'
            WHEN r.role = 'secretary' AND pk.ctype IN ('permanent', 'fixed_term') THEN 'promoted'
            ELSE 'not_eligible' END AS status
FROM requests q
LEFT JOIN (SELECT * FROM picks WHERE rn = 1) pk
  ON pk.first_name IS NOT DISTINCT FROM q.first_name AND pk.last_name IS NOT DISTINCT FROM q.last_name
LEFT JOIN roles r ON r.employee_id = pk.employee_id
