WITH checked AS (
  SELECT *, CASE
      WHEN NOT regexp_full_match(contract_id, '[A-Z]{3}[0-9]{7}') THEN 'pattern:contract_id'
      WHEN NOT regexp_full_match(employee_id, '[A-Z]{6}[0-9]{2}[A-Z][0-9]{2}[A-Z][0-9]{3}[A-Z]') THEN 'pattern:employee_id'
      WHEN NOT CASE lower(contract_type) WHEN 'permanent' THEN term_years IS NULL
               WHEN 'fixed_term' THEN term_years IS NOT NULL WHEN 'part_time' THEN term_years IS NOT NULL
               WHEN 'apprentice' THEN term_years IS NOT NULL ELSE false END THEN 'contract_term'
      WHEN start_date <= DATE '1990-01-01' THEN 'date_floor'
      WHEN employee_id NOT IN (SELECT employee_id FROM employee WHERE employee_id IS NOT NULL)
        THEN 'foreign_key:employee_id'
    END AS failed
  FROM (SELECT DISTINCT * FROM contract)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY contract_id, failed ORDER BY start_date) AS turn FROM checked
), judged AS (
  SELECT *, coalesce(failed, CASE WHEN turn > 1 THEN 'duplicate_key' END) AS reason FROM ranked
)
SELECT contract_id, employee_id, term_years, contract_type, start_date, reason IS NULL AS accepted, reason FROM judged
