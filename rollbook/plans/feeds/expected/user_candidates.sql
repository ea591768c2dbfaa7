SELECT 1 AS kind, source_pos, school_id, contact_id AS sourcedId, email AS username,
       ${stripped|last_name} AS familyName, ${stripped|first_name} AS givenName,
       NULL::VARCHAR AS activeDirectoryMatchId, email, e164_phone AS phone, NULL::VARCHAR AS sms,
       NULL::VARCHAR AS userNumber
FROM family_contacts JOIN ${contact_phone_cleanup} USING (school_id, source_pos, contact_id)
WHERE email <> '' AND first_name <> '' AND last_name <> ''
UNION ALL
SELECT 2, 0, school_id, student_id, address, last_name, first_name, address, address, NULL, NULL, student_id
FROM ${graded_students}
UNION ALL
SELECT 3, 0, school_id, employee_id, address, last_name, first_name, address, address, NULL, NULL, employee_id
FROM ${active_teachers}
WHERE address IS NOT NULL
