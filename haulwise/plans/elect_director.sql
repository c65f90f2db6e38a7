WITH roles AS (SELECT employee_id, min(lower(trim(role))) AS role FROM clerk GROUP BY employee_id),
eligible AS (SELECT r.employee_id FROM roles r
             WHERE r.role NOT IN ('director', 'secretary')
               AND EXISTS (SELECT 1 FROM contract c WHERE c.employee_id = r.employee_id
                           AND lower(trim(c.contract_type)) = 'permanent')),
w AS (SELECT max(employee_id) AS winner FROM eligible)
SELECT DISTINCT c.employee_id, c.role AS old_role, 'director' AS new_role
FROM clerk c, w WHERE c.employee_id = w.winner
UNION ALL
SELECT DISTINCT c.employee_id, c.role AS old_role, 'manager' AS new_role
FROM clerk c JOIN roles r ON r.employee_id = c.employee_id, w
WHERE w.winner IS NOT NULL AND r.role = 'director' AND c.employee_id <> w.winner
