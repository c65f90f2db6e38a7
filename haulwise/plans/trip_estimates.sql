SELECT departs_at, driver_id, km, floor(km / 300)::BIGINT AS est_stops, floor(km / 90)::BIGINT AS est_hours,
       stops = floor(km / 300) AS stops_match, hours = floor(km / 90) AS hours_match
FROM trip
