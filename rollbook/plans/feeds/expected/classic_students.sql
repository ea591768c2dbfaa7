SELECT student_id AS Student_id, school_id AS School_id, username AS Username, ext_id AS Student_number,
       strftime(${valid_date|dob}, '%m/%d/%Y') AS Dob, coalesce(${feed_grade|grade}, grade) AS Grade,
       state_id AS State_id, email AS Secondary_email, first_name AS First_name, last_name AS Last_name,
       '' AS Middle_name, '' AS Status, code AS Password,
       row_number() OVER (PARTITION BY school_id ORDER BY student_id) AS line_no
FROM ${graded_students}
