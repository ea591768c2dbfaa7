WITH stored AS (
    SELECT school_id, student_id,
           [details.first_name, details.last_name, details.grade, details.email, details.code] AS before
    FROM students WHERE details IS NOT NULL
), incoming AS (
    SELECT school_id, parent_id AS student_id, reply_id,
           records[1] ->> ['FirstName', 'LastName', 'Grade', 'Email', 'Code'] AS after
    FROM ${latest_replies|school_id, entity, parent_id}
    WHERE entity = 'student_details' AND parent_id IS NOT NULL
)
SELECT school_id, student_id, v[1] AS first_name, v[2] AS last_name, v[3] AS grade, v[4] AS email, v[5] AS code,
       CASE WHEN before IS NULL THEN 'inserted' WHEN v IS DISTINCT FROM before THEN 'updated' ELSE 'unchanged' END
           AS action,
       reply_id
FROM (SELECT *, if(reply_id IS NULL, before, after) AS v FROM stored FULL JOIN incoming USING (school_id, student_id))
WHERE v IS NOT NULL
