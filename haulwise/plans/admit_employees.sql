WITH r AS (SELECT DISTINCT * FROM employee),
j AS (
    SELECT *,
        CASE WHEN employee_id IS NULL OR employee_id = '' THEN 'required:employee_id'
             WHEN first_name IS NULL OR first_name = '' THEN 'required:first_name'
             WHEN last_name IS NULL OR last_name = '' THEN 'required:last_name'
             WHEN birth_date IS NULL THEN 'required:birth_date'
             WHEN length(employee_id) > 16 THEN 'width:employee_id'
             WHEN length(first_name) > 20 THEN 'width:first_name'
             WHEN length(last_name) > 20 THEN 'width:last_name'
             WHEN NOT regexp_full_match(employee_id, '[A-Z]{6}[0-9]{2}[A-Z][0-9]{2}[A-Z][0-9]{3}[A-Z]') THEN 'pattern:employee_id'
             WHEN floor((DATE '2023-01-01' - birth_date) / 365) < 18 THEN 'too_young'
             WHEN floor((DATE '2023-01-01' - birth_date) / 365) > 60 THEN 'too_old'
        END AS pre
    FROM r
),
k AS (
    SELECT j.*, CASE WHEN pre IS NULL THEN row_number() OVER (
        PARTITION BY employee_id, pre IS NULL
        ORDER BY employee_id NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST, birth_date NULLS FIRST) END AS rn
    FROM j
)
SELECT employee_id, first_name, last_name, birth_date, pre IS NULL AND rn = 1 AS accepted,
       CASE WHEN pre IS NOT NULL THEN pre WHEN rn > 1 THEN 'duplicate_key' END AS reason
FROM k
