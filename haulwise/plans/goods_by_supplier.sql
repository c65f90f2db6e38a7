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
t AS (SELECT DISTINCT departs_at, driver_id, supplier_id FROM trip)
SELECT t.supplier_id, coalesce(lower(trim(u.goods)), 'unknown') AS goods, count(*) AS lots,
       sum(u.weight)::BIGINT AS total_weight
FROM ul u JOIN s ON s.tracking_id = u.tracking_id
JOIN t ON t.departs_at = s.departs_at AND t.driver_id = s.driver_id
GROUP BY 1, 2
