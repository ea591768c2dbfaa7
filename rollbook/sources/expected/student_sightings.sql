SELECT school_id, parent_id AS student_id, fetched_at, reply_id, records[1] ->> 'Grade' AS grade,
       records[1] ->> 'FirstName' AS first_name, records[1] ->> 'LastName' AS last_name
FROM ${read_replies}
WHERE entity = 'student_details' AND parent_id IS NOT NULL AND len(records) > 0
