WITH w AS (SELECT driver_id, departs_at AS s, departs_at + to_hours(hours + 8) AS e FROM trip),
g AS (SELECT *, max(e) OVER (PARTITION BY driver_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
      FROM w),
h AS (SELECT *, sum(CASE WHEN reach IS NULL OR s > reach THEN 1 ELSE 0 END)
                  OVER (PARTITION BY driver_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS grp FROM g),
m AS (SELECT driver_id, min(s) AS s, max(e) AS e FROM h GROUP BY driver_id, grp),
req AS (SELECT d.employee_id AS driver_id, (mo + INTERVAL 8 HOUR) AS request_at
        FROM (SELECT DISTINCT employee_id FROM driver) d,
             (SELECT unnest(generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2022-12-01', INTERVAL 1 MONTH)) AS mo))
SELECT req.driver_id, req.request_at, coalesce(max(m.e), req.request_at) AS slot_at
FROM req LEFT JOIN m ON m.driver_id = req.driver_id AND m.s <= req.request_at AND req.request_at <= m.e
GROUP BY req.driver_id, req.request_at
