WITH tl0 AS (
    SELECT waybill, tracking_id, goods, received_at, trim(weight) AS w FROM lot
),
tl1 AS (
    SELECT *, CASE WHEN w IS NULL OR w = '' THEN NULL
                   WHEN regexp_full_match(w, '-?[0-9]*(\.[0-9]+)?') AND regexp_matches(w, '[0-9]')
                   THEN try_cast(round(try_cast(w AS DECIMAL(38, 10))) AS BIGINT) END AS wv
    FROM tl0
),
tls AS (
    SELECT waybill, tracking_id, wv AS weight, goods, received_at,
        CASE WHEN w IS NULL OR w = '' THEN 'missing_weight' WHEN wv IS NULL THEN 'bad_weight' ELSE 'ok' END AS status
    FROM tl1
),
ud AS (
    SELECT DISTINCT waybill, tracking_id, weight, goods, received_at FROM tls WHERE status = 'ok'
),
ul AS (
    SELECT waybill, tracking_id, weight, goods, received_at, versions FROM (
        SELECT *, row_number() OVER (PARTITION BY waybill
                                     ORDER BY received_at DESC, weight DESC, tracking_id DESC, goods DESC NULLS LAST) AS rn,
               count(*) OVER (PARTITION BY waybill) AS versions
        FROM ud) WHERE rn = 1
),
s AS (SELECT DISTINCT tracking_id, departs_at, driver_id FROM shipment),
t AS (SELECT DISTINCT departs_at, driver_id FROM trip),
lt AS (SELECT s.departs_at, s.driver_id, u.weight
       FROM ul u JOIN s ON s.tracking_id = u.tracking_id
       JOIN t ON t.departs_at = s.departs_at AND t.driver_id = s.driver_id),
pl AS (
    SELECT d.employee_id AS driver_id, min(v.payload)::BIGINT AS payload
    FROM (SELECT DISTINCT employee_id, plate FROM driver) d JOIN vehicle v USING (plate)
    GROUP BY 1
),
loads AS (
    SELECT lt.departs_at, lt.driver_id, count(*) AS lots, sum(lt.weight)::BIGINT AS total_weight, pl.payload
    FROM lt LEFT JOIN pl ON pl.driver_id = lt.driver_id
    GROUP BY lt.departs_at, lt.driver_id, pl.payload
),
figures AS (
    SELECT date_trunc('month', departs_at)::DATE AS month, 1 AS trips, km, 0 AS shipments, 0 AS weight, 0 AS pay,
           0 AS upkeep FROM trip
    UNION ALL
    SELECT date_trunc('month', departs_at)::DATE, 0, 0, 1, 0, 0, 0
    FROM (SELECT DISTINCT * FROM shipment) SEMI JOIN trip USING (departs_at, driver_id)
    UNION ALL
    SELECT date_trunc('month', departs_at)::DATE, 0, 0, 0, total_weight, 0, 0 FROM loads
    UNION ALL
    SELECT date_trunc('month', pay_date)::DATE, 0, 0, 0, 0, amount, 0 FROM (SELECT DISTINCT * FROM payslip)
    UNION ALL
    SELECT date_trunc('month', start_date)::DATE, 0, 0, 0, 0, 0, cost FROM (SELECT DISTINCT * FROM maintenance)
)
SELECT month, sum(trips)::BIGINT AS trips, sum(km)::BIGINT AS km, sum(shipments)::BIGINT AS shipments,
       sum(weight)::BIGINT AS weight, sum(pay)::DECIMAL(20, 2) AS pay, sum(upkeep)::BIGINT AS upkeep
FROM figures GROUP BY month
