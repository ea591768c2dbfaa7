SELECT school_id, address AS user_principal_name, student_id, fetched_at AS first_seen
FROM (
    SELECT *, lower(${username|first_name|last_name}) || '@student.school.example' AS address
    FROM ${student_sightings}
)
ANTI JOIN ${directory_addresses} USING (school_id, address)
WHERE grade IS NOT NULL AND address IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY school_id, address ORDER BY fetched_at, reply_id) = 1
