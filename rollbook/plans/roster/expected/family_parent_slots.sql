SELECT family_id, school_id, coalesce(len(p), 0) AS primary_contacts,
       p[1].last_name AS Parent1LastName, p[1].first_name AS Parent1FirstName,
       p[2].last_name AS Parent2LastName, p[2].first_name AS Parent2FirstName,
       p[1].email AS PrimaryParentEmail, p[2].email AS SecondaryParentEmail, p[3].email AS TertiaryParentEmail
FROM families LEFT JOIN (
    SELECT school_id, family_id, list(c ORDER BY source_pos) AS p
    FROM (SELECT DISTINCT * FROM family_contacts WHERE primary_parent = 1) c
    GROUP BY ALL
) USING (school_id, family_id)
