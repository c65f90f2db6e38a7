WITH a AS (SELECT DISTINCT * FROM absence),
off AS (SELECT employee_id, min(office_id) AS office_id FROM clerk GROUP BY employee_id),
sz AS (SELECT office_id, count(DISTINCT employee_id) AS n FROM clerk GROUP BY office_id),
j AS (SELECT a.start_date, a.employee_id, a.end_date, off.office_id, (sz.n - 1)::BIGINT AS mates
      FROM a LEFT JOIN off ON off.employee_id = a.employee_id LEFT JOIN sz ON sz.office_id = off.office_id)
SELECT *, office_id IS NOT NULL AND mates <= 2 AS accepted,
       CASE WHEN office_id IS NULL THEN 'not_a_clerk' WHEN mates > 2 THEN 'office_uncovered' END AS reason
FROM j
