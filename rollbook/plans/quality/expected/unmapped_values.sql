SELECT *, count(*) AS occurrences
FROM (
    SELECT school_id, 'grade' AS kind, details.grade AS value FROM students WHERE ${feed_grade|value} IS NULL
    UNION ALL
    SELECT school_id, 'term', term_length FROM classes WHERE term_length NOT IN ('First', 'Second', 'Full Year')
    UNION ALL
    SELECT school_id, 'position', job_position FROM employees
    WHERE ${stripped|job_position} NOT IN ('Teacher', 'Substitute')
    UNION ALL
    SELECT school_id, 'relation', relation FROM family_contacts
    WHERE ${stripped|relation} NOT IN (
        '', 'Mother', 'Father', 'Parents', 'Stepmother', 'Stepfather', 'Grandmother', 'Grandfather', 'Grandparents',
        'Aunt', 'Uncle', 'Sibling', 'Relative', 'Nanny', 'DayCare Provider', 'Helper', 'Partner', 'Close Friend',
        'Colleague', 'Not Defined', 'Student'
    )
    UNION ALL
    SELECT school_id, 'phone', coalesce(nullif(cell_phone, ''), nullif(work_phone, ''), nullif(home_phone, ''))
    FROM family_contacts JOIN ${contact_phone_cleanup} USING (school_id, source_pos)
    WHERE e164_phone IS NULL
)
WHERE value IS NOT NULL
GROUP BY ALL
