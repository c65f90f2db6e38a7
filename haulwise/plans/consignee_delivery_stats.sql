SELECT consignee_id, count(*) AS shipments,
       sum(date_diff('microsecond', departs_at, delivers_at))::DOUBLE / (count(*) * 3600000000.0) AS avg_lead_hours,
       count(*) FILTER (WHERE delivers_at < departs_at) AS early
FROM (SELECT DISTINCT * FROM shipment) GROUP BY consignee_id
