WITH names AS (
    SELECT school_id, student_id, unnest(['first_name', 'last_name']) AS field,
           unnest([first_name, last_name]) AS value,
           concat_ws(' ', 'student', ${stripped|first_name}, ${stripped|last_name}) AS context
    FROM students
), staff AS (
    SELECT school_id, employee_id, unnest(['first_name', 'last_name', 'email']) AS field,
           unnest([first_name, last_name, email]) AS value,
           concat_ws(' ', 'employee', ${stripped|first_name}, ${stripped|last_name}) AS context
    FROM employees WHERE is_active <> 0
), contacts AS (
    SELECT school_id, contact_id, unnest(['first_name', 'last_name', 'email']) AS field,
           unnest([first_name, last_name, email]) AS value,
           concat_ws(' ', 'contact', ${stripped|first_name}, ${stripped|last_name}, 'of family', family_id, family_name)
               AS context
    FROM family_contacts LEFT JOIN families USING (school_id, family_id)
), only_classes AS (
    SELECT school_id, class_id FROM student_classes JOIN students USING (school_id, student_id)
    QUALIFY count(*) OVER (PARTITION BY school_id, student_id) = 1
)
SELECT school_id, unnest(${name_problems|value|field = 'first_name'}) AS rule, 'students' AS entity,
       student_id AS entity_id, field, value, context
FROM names
UNION ALL
SELECT school_id, 'staff_padding', 'employees', employee_id, field, value, context
FROM staff WHERE value <> ${stripped|value}
UNION ALL
SELECT school_id, 'staff_domain', 'employees', employee_id, field, value, context
FROM staff WHERE field = 'email' AND value <> '' AND NOT ends_with(lower(${stripped|value}), '@school.example')
UNION ALL
SELECT school_id, 'contact_padding', 'family_contacts', contact_id, field, value, context
FROM contacts WHERE value <> ${stripped|value}
UNION ALL
SELECT school_id, 'empty_family', 'families', family_id, 'family_name', family_name,
       concat_ws(' ', 'family', family_name, 'has no students')
FROM families ANTI JOIN students USING (school_id, family_id)
UNION ALL
SELECT school_id, 'empty_class', 'classes', class_id, 'class_name', class_name,
       concat_ws(' ', 'class', class_name, 'has no students of its own')
FROM classes ANTI JOIN only_classes USING (school_id, class_id)
