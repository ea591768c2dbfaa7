SELECT school_id, student_id, student_code, unnest(details),
       ${username|details.first_name|details.last_name} AS username,
       username || '@student.school.example' AS address
FROM students
WHERE details.grade IS NOT NULL AND details.first_name IS NOT NULL AND details.last_name IS NOT NULL
