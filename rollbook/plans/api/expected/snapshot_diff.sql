WITH records AS (
    SELECT p.school_id, p.entity, p.parent_id, record_key, age, reply_id, record_no
    FROM (FROM ${complete_pulls} WHERE age <= 2 QUALIFY max(age) OVER (PARTITION BY school_id) = 2) p
    JOIN ${keyed_records} USING (reply_id)
    QUALIFY record_no = max(record_no) OVER (PARTITION BY reply_id, record_key)
)
SELECT school_id, entity, parent_id, record_key, '' AS field, if(max(age) = 1, 'added', 'removed') AS change,
       NULL::VARCHAR AS old_value, NULL::VARCHAR AS new_value
FROM records
GROUP BY school_id, entity, parent_id, record_key
HAVING count(*) = 1
UNION ALL
SELECT r.school_id, r.entity, r.parent_id, r.record_key, field, 'changed',
       max(value) FILTER (age = 2) AS old_value, max(value) FILTER (age = 1) AS new_value
FROM (FROM records QUALIFY count(*) OVER (PARTITION BY school_id, entity, parent_id, record_key) = 2) r
JOIN ${reply_fields_flat} USING (reply_id, record_no)
GROUP BY r.school_id, r.entity, r.parent_id, r.record_key, field
HAVING old_value IS DISTINCT FROM new_value
