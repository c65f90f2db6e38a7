WITH w AS (SELECT driver_id, departs_at AS s, departs_at + to_hours(hours + 8) AS e FROM trip),
g AS (SELECT *, max(e) OVER (PARTITION BY driver_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
      FROM w),
h AS (SELECT *, sum(CASE WHEN reach IS NULL OR s > reach THEN 1 ELSE 0 END)
                  OVER (PARTITION BY driver_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS grp
      FROM g)
SELECT driver_id, min(s) AS window_start, max(e) AS window_end, count(*) AS trips
FROM h GROUP BY driver_id, grp
