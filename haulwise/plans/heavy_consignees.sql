WITH s AS (SELECT DISTINCT * FROM shipment),
c AS (SELECT consignee_id, count(*) AS shipments FROM s GROUP BY consignee_id),
n AS (SELECT sum(shipments) AS total FROM c)
SELECT c.consignee_id, c.shipments, c.shipments / n.total AS share
FROM c, n WHERE c.shipments >= 0.01 * n.total
