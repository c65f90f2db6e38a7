SELECT DISTINCT tracking_id, departs_at, driver_id, delivers_at,
       date_diff('microsecond', delivers_at, departs_at) / 3600000000.0 AS hours_early
FROM shipment WHERE delivers_at < departs_at
