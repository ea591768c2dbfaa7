SELECT school_id, student_id, class_id FROM student_classes JOIN students USING (school_id, student_id)
QUALIFY count(*) OVER (PARTITION BY school_id, student_id) = 1
