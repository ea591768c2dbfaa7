SELECT school_id AS School_id, class_id AS Section_id, student_id AS Student_id,
       row_number() OVER (PARTITION BY school_id ORDER BY class_id, student_id) AS line_no
FROM (SELECT DISTINCT school_id, class_id, student_id FROM student_classes JOIN students USING (school_id, student_id))
