SELECT school_id AS School_id, school_name AS School_name, school_id AS School_number,
       'Prekindergarten' AS Low_grade, '12' AS High_grade, first_name || ' ' || last_name AS Principal,
       email AS Principal_email
FROM schools JOIN employees USING (school_id)
WHERE manager_id = employee_id
QUALIFY count(*) OVER (PARTITION BY school_id) = 1
