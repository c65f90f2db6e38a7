SELECT o.office_id, count(DISTINCT c.employee_id) AS clerks,
       count(DISTINCT c.employee_id) = 0 AS accepted,
       CASE WHEN count(DISTINCT c.employee_id) > 0 THEN 'has_clerks' END AS reason
FROM (SELECT DISTINCT office_id FROM office) o LEFT JOIN clerk c ON c.office_id = o.office_id
GROUP BY o.office_id
