WITH judged AS (
  SELECT *, CASE
      WHEN supplier_id = '' THEN 'required:supplier_id'
      WHEN length(supplier_id) > 11 THEN 'width:supplier_id'
      WHEN NOT regexp_full_match(driver_id, '[A-Z]{6}[0-9]{2}[A-Z][0-9]{2}[A-Z][0-9]{3}[A-Z]') THEN 'pattern:driver_id'
      WHEN driver_id NOT IN (SELECT employee_id FROM driver WHERE employee_id IS NOT NULL) THEN 'foreign_key:driver_id'
    END AS reason
  FROM trip
)
SELECT departs_at, driver_id, supplier_id, km, stops, hours, reason IS NULL AS accepted, reason FROM judged
