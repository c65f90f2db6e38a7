WITH a AS (SELECT DISTINCT * FROM absence),
days AS (SELECT employee_id, count(DISTINCT d) AS days FROM (
             SELECT employee_id, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS d
             FROM a WHERE end_date >= start_date) GROUP BY employee_id),
per AS (SELECT employee_id, count(*) FILTER (WHERE end_date >= start_date) AS periods,
               count(*) FILTER (WHERE end_date < start_date) AS reversed, sum(pay)::BIGINT AS paid
        FROM a GROUP BY employee_id)
SELECT per.employee_id, per.periods, per.reversed, coalesce(days.days, 0) AS days, per.paid
FROM per LEFT JOIN days ON days.employee_id = per.employee_id
