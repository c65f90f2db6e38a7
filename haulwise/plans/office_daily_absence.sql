WITH off AS (SELECT employee_id, min(office_id) AS office_id FROM clerk GROUP BY employee_id),
seated AS (SELECT office_id, count(*) AS seated FROM off GROUP BY office_id),
ld AS (SELECT DISTINCT employee_id, leave_day FROM (
           SELECT employee_id, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS leave_day
           FROM absence WHERE end_date >= start_date))
SELECT off.office_id, ld.leave_day, count(*) AS on_leave, max(seated.seated) AS seated
FROM ld JOIN off ON off.employee_id = ld.employee_id JOIN seated ON seated.office_id = off.office_id
GROUP BY off.office_id, ld.leave_day
