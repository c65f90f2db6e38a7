WITH r AS (SELECT DISTINCT * FROM shipment),
j AS (
    SELECT r.*,
        CASE WHEN tracking_id IS NULL OR tracking_id = '' THEN 'required:tracking_id'
             WHEN departs_at IS NULL THEN 'required:departs_at'
             WHEN driver_id IS NULL OR driver_id = '' THEN 'required:driver_id'
             WHEN delivers_at IS NULL THEN 'required:delivers_at'
             WHEN consignee_id IS NULL OR consignee_id = '' THEN 'required:consignee_id'
             WHEN length(tracking_id) > 10 THEN 'width:tracking_id'
             WHEN length(driver_id) > 16 THEN 'width:driver_id'
             WHEN length(consignee_id) > 11 THEN 'width:consignee_id'
             WHEN NOT EXISTS (SELECT 1 FROM trip t WHERE t.departs_at = r.departs_at AND t.driver_id = r.driver_id)
                  THEN 'foreign_key:departs_at,driver_id'
        END AS pre
    FROM r
),
k AS (
    SELECT j.*, CASE WHEN pre IS NULL THEN row_number() OVER (
        PARTITION BY tracking_id, pre IS NULL
        ORDER BY tracking_id NULLS FIRST, departs_at NULLS FIRST, driver_id NULLS FIRST, delivers_at NULLS FIRST,
                 consignee_id NULLS FIRST) END AS rn
    FROM j
),
v AS (
    SELECT tracking_id, departs_at, driver_id, delivers_at, consignee_id, pre IS NULL AND rn = 1 AS accepted,
           CASE WHEN pre IS NOT NULL THEN pre WHEN rn > 1 THEN 'duplicate_key' END AS reason
    FROM k
),
w AS (
    SELECT tracking_id, departs_at, driver_id,
           row_number() OVER (PARTITION BY departs_at, driver_id ORDER BY tracking_id) AS rnk
    FROM (SELECT DISTINCT tracking_id, departs_at, driver_id FROM v WHERE accepted)
)
SELECT v.*, CASE WHEN v.accepted THEN w.rnk > 3 END AS warning
FROM v LEFT JOIN w ON w.tracking_id = v.tracking_id AND w.departs_at = v.departs_at AND w.driver_id = v.driver_id
