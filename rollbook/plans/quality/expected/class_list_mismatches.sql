WITH timetable AS (
    SELECT school_id, class_id, student_id FROM student_classes
), listed AS (
    FROM (SELECT school_id, class_id, unnest(directory_ids) AS student_id FROM classes) WHERE student_id IS NOT NULL
)
SELECT m.*, c.class_id IS NOT NULL AS class_known
FROM (
    SELECT *, 'timetable' AS only_in FROM (FROM timetable EXCEPT FROM listed)
    UNION ALL
    SELECT *, 'directory' FROM (FROM listed EXCEPT FROM timetable)
) m
LEFT JOIN classes c ON c.school_id = m.school_id AND c.class_id = m.class_id
