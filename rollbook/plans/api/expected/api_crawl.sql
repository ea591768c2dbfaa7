WITH answers AS (
    FROM ${latest_replies|school_id, pull_id, entity, parent_id} WHERE pull_id IS NOT NULL
), listed AS (
    SELECT DISTINCT school_id, pull_id, entity, unnest(records) ->> 'ID' AS id FROM answers WHERE parent_id IS NULL
), requests AS (
    SELECT school_id, pull_id, NULL::VARCHAR AS parent_id,
           unnest(['school', 'families', 'students', 'contacts', 'classes', 'employees', 'years']) AS entity
    FROM (SELECT DISTINCT school_id, pull_id FROM api_replies WHERE pull_id IS NOT NULL)
    UNION ALL
    SELECT school_id, pull_id, id, unnest(CASE entity
        WHEN 'families' THEN ['family_contacts', 'family_details', 'family_students']
        WHEN 'students' THEN ['student_classes', 'student_details', 'student_custom_fields']
        WHEN 'classes' THEN ['class_details', 'class_students']
        WHEN 'years' THEN ['years_details']
    END)
    FROM listed WHERE id IS NOT NULL
)
SELECT q.school_id, q.pull_id, q.entity, coalesce(q.parent_id, '') AS parent_id,
       count(DISTINCT r.reply_id) AS attempts, max(a.reply_id) AS reply_id,
       CASE max(a.http_status) WHEN 200 THEN 'data' WHEN 204 THEN 'no_data' ELSE if(attempts > 0, 'failed', 'missing') END
           AS outcome
FROM requests q
LEFT JOIN api_replies r ON r.school_id = q.school_id AND r.pull_id = q.pull_id AND r.entity = q.entity
    AND r.parent_id IS NOT DISTINCT FROM q.parent_id
LEFT JOIN answers a ON a.reply_id = r.reply_id
GROUP BY q.school_id, q.pull_id, q.entity, q.parent_id
