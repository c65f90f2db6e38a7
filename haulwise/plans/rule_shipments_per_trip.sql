SELECT tracking_id, departs_at, driver_id, arrival_rank, arrival_rank > 3 AS warning
FROM (SELECT *, row_number() OVER (PARTITION BY departs_at, driver_id ORDER BY tracking_id) AS arrival_rank
      FROM (SELECT DISTINCT tracking_id, departs_at, driver_id FROM shipment))
