SELECT employee_id AS Teacher_id, school_id AS School_id, username AS Teacher_email, username AS Username,
       job_position AS Title, last_name AS Last_name, first_name AS First_name, NULL::VARCHAR AS Password,
       row_number() OVER (PARTITION BY school_id ORDER BY employee_id) AS line_no
FROM ${active_teachers}
WHERE username IS NOT NULL
