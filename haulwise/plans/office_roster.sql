SELECT DISTINCT c.employee_id, c.office_id, o.capacity
FROM clerk c JOIN office o ON c.office_id = o.office_id
