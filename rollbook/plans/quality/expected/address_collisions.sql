SELECT school_id, lower(address) AS address, count(*) AS claimants,
       string_agg(student_id, ',' ORDER BY student_id) AS student_ids,
       count(DISTINCT ${valid_date|dob}) AS birth_dates
FROM ${graded_students}
GROUP BY 1, 2
HAVING count(*) > 1
