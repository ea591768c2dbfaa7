SELECT student_id, school_id, ${username|first_name|last_name} AS username,
       username || '@student.school.example' AS address
FROM students
