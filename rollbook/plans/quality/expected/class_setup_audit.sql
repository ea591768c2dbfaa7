SELECT class_id, unnest(list_filter([
    if(${stripped|coalesce(primary_teacher, '')} = '', 'no_teacher_name', NULL),
    if(coalesce(primary_staff_id, '') IN ('', '0'), 'no_teacher_id', NULL),
    if(${stripped|coalesce(facility.room, '')} = '', 'no_room', NULL)
], lambda finding: finding IS NOT NULL)) AS finding, school_id, class_name, coalesce(enrolled, 0) AS students
FROM classes LEFT JOIN (
    SELECT school_id, class_id, count(DISTINCT student_id) AS enrolled FROM student_classes GROUP BY ALL
) USING (school_id, class_id)
