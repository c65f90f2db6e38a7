WITH ta AS (
    SELECT work_date, employee_id, received_at,
        CASE WHEN regexp_full_match(trim(clock_in), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{2}')
             THEN try_strptime(trim(clock_in), '%Y-%m-%d %H:%M') END AS clock_in,
        CASE WHEN regexp_full_match(trim(clock_out), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{2}')
             THEN try_strptime(trim(clock_out), '%Y-%m-%d %H:%M') END AS clock_out,
        coalesce(trim(clock_in) <> '', false) AS in_present,
        coalesce(trim(clock_out) <> '', false) AS out_present
    FROM attendance
),
tas AS (
    SELECT work_date, employee_id, clock_in, clock_out, received_at,
        CASE WHEN in_present AND clock_in IS NULL THEN 'bad_clock_in'
             WHEN out_present AND clock_out IS NULL THEN 'bad_clock_out'
             ELSE 'ok' END AS status
    FROM ta
),
dd AS (
    SELECT DISTINCT work_date, employee_id, clock_in, clock_out, received_at FROM tas WHERE status = 'ok'
),
da AS (
    SELECT work_date, employee_id, clock_in, clock_out, received_at, versions FROM (
        SELECT *, row_number() OVER (PARTITION BY work_date, employee_id
                                     ORDER BY received_at DESC, clock_out DESC NULLS LAST, clock_in DESC NULLS LAST) AS rn,
               count(*) OVER (PARTITION BY work_date, employee_id) AS versions
        FROM dd) WHERE rn = 1
),
f AS (SELECT work_date, employee_id,
             clock_in IS NULL AS missing_in, clock_out IS NULL AS missing_out,
             coalesce(clock_out < clock_in, false) AS out_before_in,
             coalesce(date_diff('microsecond', clock_in, clock_out) >= 0 AND date_diff('microsecond', clock_in, clock_out) < 3600000000, false) AS short_stay,
             coalesce(clock_in::DATE <> work_date, false) AS wrong_day
      FROM da)
SELECT * FROM f WHERE missing_in OR missing_out OR out_before_in OR short_stay OR wrong_day
