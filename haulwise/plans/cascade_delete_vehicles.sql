WITH tk AS (SELECT DISTINCT departs_at, driver_id FROM trip),
trips AS (SELECT driver_id, count(*) AS trips FROM (SELECT DISTINCT * FROM trip) GROUP BY driver_id),
ships AS (SELECT DISTINCT s.* FROM shipment s JOIN tk ON tk.departs_at = s.departs_at AND tk.driver_id = s.driver_id),
shipn AS (SELECT driver_id, count(*) AS shipments FROM ships GROUP BY driver_id),
lotn AS (SELECT x.driver_id, count(*) AS lots
         FROM (SELECT DISTINCT driver_id, tracking_id FROM ships) x JOIN (SELECT DISTINCT * FROM lot) l
           ON l.tracking_id = x.tracking_id
         GROUP BY x.driver_id),
freight AS (SELECT trips.driver_id, trips.trips, shipn.shipments, lotn.lots FROM trips
            LEFT JOIN shipn ON shipn.driver_id = trips.driver_id LEFT JOIN lotn ON lotn.driver_id = trips.driver_id),
h AS (SELECT DISTINCT plate, employee_id FROM driver),
dn AS (SELECT plate, count(*) AS drivers FROM (SELECT DISTINCT * FROM driver) GROUP BY plate),
fp AS (SELECT h.plate, sum(f.trips) AS trips, sum(f.shipments) AS shipments, sum(f.lots) AS lots
       FROM h JOIN freight f ON f.driver_id = h.employee_id GROUP BY h.plate)
SELECT v.plate, coalesce(dn.drivers, 0)::BIGINT AS drivers, coalesce(fp.trips, 0)::BIGINT AS trips,
       coalesce(fp.shipments, 0)::BIGINT AS shipments, coalesce(fp.lots, 0)::BIGINT AS lots
FROM (SELECT DISTINCT plate FROM vehicle) v LEFT JOIN dn ON dn.plate = v.plate LEFT JOIN fp ON fp.plate = v.plate
