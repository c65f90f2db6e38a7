SELECT lower(trim(first_name)) AS first_name, lower(trim(last_name)) AS last_name,
       count(DISTINCT employee_id) AS people, list_sort(list(DISTINCT employee_id)) AS ids
FROM employee GROUP BY 1, 2 HAVING count(DISTINCT employee_id) >= 2
