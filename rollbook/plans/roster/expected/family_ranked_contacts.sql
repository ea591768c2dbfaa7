SELECT family_id, school_id,
       coalesce(surnames[1], '') AS Parent1LastName, coalesce(given_names[1], '') AS Parent1FirstName,
       coalesce(surnames[2], '') AS Parent2LastName, coalesce(given_names[2], '') AS Parent2FirstName,
       coalesce(emails[1], '') AS PrimaryParentEmail, coalesce(emails[2], '') AS SecondaryParentEmail,
       coalesce(emails[3], '') AS TertiaryParentEmail
FROM families LEFT JOIN (
    SELECT school_id, family_id,
           list(${stripped|last_name} ORDER BY source_pos) FILTER (primary_parent = 1) AS surnames,
           list(${stripped|first_name} ORDER BY source_pos) FILTER (primary_parent = 1) AS given_names,
           list(${stripped|email} ORDER BY priority, source_pos) FILTER (priority < 100 AND email LIKE '%@%') AS emails
    FROM ${prioritized_contacts}
    GROUP BY ALL
) USING (school_id, family_id)
