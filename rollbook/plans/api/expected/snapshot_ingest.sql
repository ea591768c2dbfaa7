WITH stored AS (
    SELECT p.*, len(records) AS records FROM ${complete_pulls} p JOIN ${read_replies} USING (reply_id) WHERE age = 1
)
SELECT school_id, entity, pull_id, count(reply_id) AS requests, coalesce(sum(records), 0)::BIGINT AS records
FROM (
    SELECT DISTINCT school_id, pull_id, unnest([
        'school', 'years', 'years_details', 'contacts', 'families', 'family_contacts', 'family_details',
        'family_students', 'students', 'student_classes', 'student_details', 'student_custom_fields', 'classes',
        'class_details', 'class_students', 'employees'
    ]) AS entity
    FROM stored
)
LEFT JOIN stored USING (school_id, pull_id, entity)
GROUP BY ALL
