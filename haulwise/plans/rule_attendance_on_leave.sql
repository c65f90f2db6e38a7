WITH k AS (SELECT DISTINCT work_date, employee_id FROM attendance),
j AS (SELECT k.*, EXISTS (SELECT 1 FROM absence a WHERE a.employee_id = k.employee_id
                           AND a.start_date <= k.work_date AND k.work_date <= a.end_date) AS on_leave FROM k)
SELECT work_date, employee_id, NOT on_leave AS accepted, CASE WHEN on_leave THEN 'on_leave' END AS reason FROM j
