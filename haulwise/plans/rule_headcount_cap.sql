SELECT employee_id, rn <= 40 AS accepted, CASE WHEN rn > 40 THEN 'headcount_cap' END AS reason
FROM (SELECT employee_id, row_number() OVER (ORDER BY employee_id) AS rn
      FROM (SELECT DISTINCT employee_id FROM employee WHERE employee_id IS NOT NULL))
