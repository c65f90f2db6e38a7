SELECT work_date, count(*) AS row_count,
       count(*) FILTER (WHERE received_at >= (work_date + 2)::TIMESTAMP) AS late_rows,
       max(floor(date_diff('microsecond', work_date::TIMESTAMP, received_at) / 86400000000.0))::BIGINT AS max_delay_days
FROM (SELECT DISTINCT * FROM attendance) GROUP BY work_date
