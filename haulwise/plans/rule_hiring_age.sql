WITH r AS (SELECT DISTINCT employee_id, birth_date FROM employee),
a AS (SELECT *, floor((DATE '2023-01-01' - birth_date) / 365)::BIGINT AS age_years FROM r)
SELECT employee_id, birth_date, age_years,
       coalesce(age_years BETWEEN 18 AND 60, true) AS accepted,
       CASE WHEN age_years < 18 THEN 'too_young' WHEN age_years > 60 THEN 'too_old' END AS reason
FROM a
