SELECT school_id, class_id AS classSourcedId, student_id AS userSourcedId, coalesce(role, 'student') AS role
FROM (SELECT DISTINCT school_id, class_id, student_id FROM student_classes JOIN students USING (school_id, student_id))
FULL JOIN (
    SELECT school_id, class_id, primary_staff_id AS student_id, 'teacher' AS role
    FROM classes WHERE primary_staff_id NOT IN ('', '0')
) USING (school_id, class_id, student_id)
