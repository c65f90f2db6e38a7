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
req AS (SELECT DISTINCT employee_id FROM employee),
dirs AS (SELECT DISTINCT employee_id FROM clerk WHERE lower(trim(role)) = 'director'),
con AS (SELECT employee_id, count(*) AS n FROM (SELECT DISTINCT * FROM contract) GROUP BY employee_id),
pay AS (SELECT o.employee_id, count(*) AS n FROM (SELECT DISTINCT * FROM payslip) p
        JOIN (SELECT DISTINCT contract_id, employee_id FROM contract) o ON o.contract_id = p.contract_id
        GROUP BY o.employee_id),
cle AS (SELECT employee_id, count(*) AS n FROM (SELECT DISTINCT * FROM clerk) GROUP BY employee_id),
drv AS (SELECT employee_id, count(*) AS n FROM (SELECT DISTINCT * FROM driver) GROUP BY employee_id),
abs AS (SELECT employee_id, count(*) AS n FROM (SELECT DISTINCT * FROM absence) GROUP BY employee_id),
att AS (SELECT employee_id, count(*) AS n FROM (SELECT DISTINCT * FROM attendance) GROUP BY employee_id)
SELECT req.employee_id,
       CASE WHEN dirs.employee_id IS NOT NULL THEN 'refused_director' ELSE 'dismissed' END AS status,
       CASE WHEN dirs.employee_id IS NOT NULL THEN 0 ELSE coalesce(con.n, 0) END::BIGINT AS contracts,
       CASE WHEN dirs.employee_id IS NOT NULL THEN 0 ELSE coalesce(pay.n, 0) END::BIGINT AS payslips,
       CASE WHEN dirs.employee_id IS NOT NULL THEN 0 ELSE coalesce(cle.n, 0) END::BIGINT AS clerks,
       CASE WHEN dirs.employee_id IS NOT NULL THEN 0 ELSE coalesce(drv.n, 0) END::BIGINT AS drivers,
       CASE WHEN dirs.employee_id IS NOT NULL THEN 0 ELSE coalesce(abs.n, 0) END::BIGINT AS absences,
       CASE WHEN dirs.employee_id IS NOT NULL OR cle.n IS NULL THEN 0 ELSE coalesce(att.n, 0) END::BIGINT AS attendance,
       CASE WHEN dirs.employee_id IS NOT NULL OR drv.n IS NULL THEN 0 ELSE coalesce(f.trips, 0) END::BIGINT AS trips,
       CASE WHEN dirs.employee_id IS NOT NULL OR drv.n IS NULL THEN 0 ELSE coalesce(f.shipments, 0) END::BIGINT AS shipments,
       CASE WHEN dirs.employee_id IS NOT NULL OR drv.n IS NULL THEN 0 ELSE coalesce(f.lots, 0) END::BIGINT AS lots
FROM req LEFT JOIN dirs ON dirs.employee_id = req.employee_id
LEFT JOIN con ON con.employee_id = req.employee_id LEFT JOIN pay ON pay.employee_id = req.employee_id
LEFT JOIN cle ON cle.employee_id = req.employee_id LEFT JOIN drv ON drv.employee_id = req.employee_id
LEFT JOIN abs ON abs.employee_id = req.employee_id LEFT JOIN att ON att.employee_id = req.employee_id
LEFT JOIN freight f ON f.driver_id = req.employee_id
