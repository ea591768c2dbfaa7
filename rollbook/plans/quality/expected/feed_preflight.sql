WITH contacts AS (
    SELECT *
    FROM family_contacts JOIN ${contact_phone_cleanup} USING (school_id, source_pos, contact_id)
), raised(school_id, outcome, reason, subject) AS (
    SELECT school_id, 'refused', 'no_current_year', school_id::VARCHAR
    FROM schools ANTI JOIN ${current_years} USING (school_id)
    UNION ALL
    SELECT school_id, 'quarantined', 'student_without_details', student_id FROM students WHERE details IS NULL
    UNION ALL
    SELECT school_id, 'skipped', 'student_without_grade', student_id
    FROM students WHERE details IS NOT NULL AND details.grade IS NULL
    UNION ALL
    SELECT school_id, 'quarantined', 'student_without_name', student_id
    FROM students WHERE details.grade IS NOT NULL AND details.first_name || details.last_name IS NULL
    UNION ALL
    SELECT school_id, 'quarantined', 'teacher_without_name', employee_id FROM ${active_teachers} WHERE address IS NULL
    UNION ALL
    SELECT school_id, 'quarantined', 'contact_without_name', contact_id
    FROM contacts WHERE email <> '' AND '' IN (coalesce(first_name, ''), coalesce(last_name, ''))
    UNION ALL
    SELECT school_id, 'warning', 'class_without_teacher', class_id
    FROM classes WHERE coalesce(primary_staff_id, '') IN ('', '0')
    UNION ALL
    SELECT school_id, 'warning', 'invalid_phone', contact_id
    FROM contacts WHERE phone_kind IS NOT NULL AND e164_phone IS NULL
    UNION ALL
    SELECT school_id, 'warning', 'unknown_relation', contact_id
    FROM contacts WHERE relation IN (SELECT value FROM ${unmapped_values} WHERE kind = 'relation')
)
SELECT school_id, outcome, reason, count(*) AS notices, min(subject) AS example FROM raised GROUP BY ALL
