WITH RECURSIVE members AS (
    SELECT school_id, family_id, 'contact ' || contact_id AS person
    FROM family_contacts SEMI JOIN families USING (school_id, family_id)
    UNION
    SELECT school_id, family_id, 'student ' || unnest(student_ids) FROM families
), reach(school_id, family_id, reached) AS (
    SELECT school_id, family_id, family_id FROM families
    UNION
    SELECT r.school_id, r.family_id, b.family_id
    FROM reach r
    JOIN members a ON a.school_id = r.school_id AND a.family_id = r.reached
    JOIN members b ON b.school_id = a.school_id AND b.person = a.person
)
SELECT family_id, school_id, min(reached) AS household_id, count(*) AS household_families FROM reach GROUP BY ALL
