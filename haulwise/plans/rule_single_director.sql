WITH r AS (SELECT DISTINCT employee_id, office_id, badge, role FROM clerk),
k AS (SELECT *, lower(trim(role)) = 'director' AS is_dir,
             row_number() OVER (PARTITION BY lower(trim(role)) = 'director'
                                ORDER BY employee_id NULLS FIRST, office_id NULLS FIRST, badge NULLS FIRST, role NULLS FIRST) AS rn
      FROM r)
SELECT employee_id, office_id, badge, role, NOT (is_dir AND rn > 1) AS accepted,
       CASE WHEN is_dir AND rn > 1 THEN 'director_exists' END AS reason
FROM k
