WITH checked AS (
  SELECT *, CASE
      WHEN NOT regexp_full_match(plate, '[A-Z]{2}[0-9]{3}[A-Z]{2}') THEN 'pattern:plate'
      WHEN lower(vehicle_class) NOT IN ('van', 'rigid', 'semi', 'road_train') THEN 'domain:vehicle_class'
      WHEN lower(make) NOT IN ('mercedes', 'iveco', 'scania', 'daf') THEN 'domain:make'
      WHEN payload <> CASE lower(vehicle_class) WHEN 'van' THEN 100 WHEN 'rigid' THEN 200 WHEN 'semi' THEN 450
                      ELSE 700 END THEN 'class_payload'
    END AS failed
  FROM (SELECT DISTINCT * FROM vehicle)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY plate, failed ORDER BY cost) AS turn FROM checked
), judged AS (
  SELECT *, coalesce(failed, CASE WHEN turn > 1 THEN 'duplicate_key' END) AS reason FROM ranked
)
SELECT plate, cost, payload, vehicle_class, make, reason IS NULL AS accepted, reason FROM judged
