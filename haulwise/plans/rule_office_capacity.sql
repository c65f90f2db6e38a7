WITH r AS (SELECT DISTINCT employee_id, office_id, badge, role FROM clerk),
k AS (SELECT r.*, o.capacity,
             row_number() OVER (PARTITION BY r.office_id ORDER BY r.employee_id, r.badge, r.role) AS rn
      FROM r JOIN office o ON o.office_id = r.office_id)
SELECT r.employee_id, r.office_id, r.badge, r.role,
       coalesce(k.rn <= k.capacity, false) AS accepted,
       CASE WHEN k.rn IS NULL THEN 'unknown_office' WHEN k.rn > k.capacity THEN 'office_full' END AS reason
FROM r LEFT JOIN k ON k.employee_id = r.employee_id AND k.office_id = r.office_id AND k.badge = r.badge AND k.role = r.role
