SELECT * FROM employees JOIN ${staff_addresses} USING (school_id, employee_id)
WHERE job_position IN ('Teacher', 'Substitute') AND is_active = 1 AND is_current = 1
