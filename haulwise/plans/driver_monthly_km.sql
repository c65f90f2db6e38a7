SELECT driver_id, date_trunc('month', departs_at)::DATE AS trip_month, count(*) AS trips,
       sum(km)::BIGINT AS km, sum(hours)::BIGINT AS hours
FROM trip GROUP BY 1, 2
