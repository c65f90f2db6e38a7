WITH w AS (SELECT driver_id, departs_at, departs_at + to_hours(hours + 8) AS e FROM trip)
SELECT a.driver_id, a.departs_at AS first_departs, b.departs_at AS second_departs,
       floor(date_diff('microsecond', b.departs_at, least(a.e, b.e)) / 60000000.0)::BIGINT AS overlap_minutes
FROM w a JOIN w b ON a.driver_id = b.driver_id AND a.departs_at < b.departs_at AND b.departs_at <= a.e
