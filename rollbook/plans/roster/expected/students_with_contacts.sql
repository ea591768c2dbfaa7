SELECT c.*, f.student_id
FROM (SELECT school_id, family_id, source_pos, unnest(student_ids) AS student_id FROM families) f
JOIN family_contacts c USING (school_id, family_id)
WHERE f.student_id IS NOT NULL AND $1
QUALIFY row_number() OVER (
    PARTITION BY school_id, student_id, contact_id ORDER BY f.source_pos DESC, c.source_pos DESC
) = 1
