WITH user_mentions AS (
    SELECT school_id, 'enrollments' AS feed_table, userSourcedId AS sourcedId FROM ${v21_enrollments}
    UNION ALL
    SELECT school_id, 'relationships', userSourcedId FROM ${v21_relationships}
    UNION ALL
    SELECT school_id, 'roles', userSourcedId FROM ${v21_roles}
)
SELECT school_id, feed_table, 'userSourcedId' AS feed_column, sourcedId AS missing_id, count(*) AS feed_rows
FROM user_mentions ANTI JOIN ${v21_users} USING (school_id, sourcedId)
GROUP BY ALL
UNION ALL
SELECT school_id, 'enrollments', 'classSourcedId', classSourcedId, count(*)
FROM ${v21_enrollments} e ANTI JOIN classes c ON c.school_id = e.school_id AND class_id = classSourcedId
GROUP BY ALL
