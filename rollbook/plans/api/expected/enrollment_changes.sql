WITH timetables AS (
    SELECT school_id, parent_id AS student_id, fetched_at AS seen_at, records
    FROM ${latest_replies|school_id, entity, parent_id}
    WHERE entity = 'student_classes' AND parent_id IS NOT NULL
), after AS (
    FROM (SELECT school_id, student_id, unnest(records) ->> 'ID' AS class_id, seen_at FROM timetables)
    WHERE class_id IS NOT NULL
), before AS (
    SELECT school_id, student_id, class_id, seen_at FROM student_classes JOIN timetables USING (school_id, student_id)
)
SELECT school_id, student_id, class_id, 'added' AS change, seen_at FROM (FROM after EXCEPT FROM before)
UNION ALL
SELECT school_id, student_id, class_id, 'dropped', seen_at FROM (FROM before EXCEPT FROM after)
