SELECT *, count(*) AS source_rows
FROM (
    SELECT school_id, 'student_details' AS lookup, student_id AS source_id, student_id AS missing_id
    FROM students WHERE details IS NULL
    UNION ALL
    SELECT school_id, 'student_family', student_id, family_id
    FROM students ANTI JOIN families USING (school_id, family_id)
    UNION ALL
    SELECT school_id, 'contact_family', contact_id, family_id
    FROM family_contacts ANTI JOIN families USING (school_id, family_id)
    UNION ALL
    SELECT school_id, 'enrollment_class', student_id, class_id
    FROM student_classes ANTI JOIN classes USING (school_id, class_id)
    UNION ALL
    SELECT school_id, 'enrollment_student', class_id, student_id
    FROM student_classes ANTI JOIN students USING (school_id, student_id)
    UNION ALL
    SELECT school_id, 'class_teacher', class_id, primary_staff_id
    FROM classes c ANTI JOIN employees e ON e.school_id = c.school_id AND employee_id = primary_staff_id
    WHERE primary_staff_id NOT IN ('', '0')
)
GROUP BY ALL
