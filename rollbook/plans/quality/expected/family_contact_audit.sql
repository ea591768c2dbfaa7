WITH counted AS (
    SELECT family_id, school_id, family_code, count(*) FILTER (primary_parent = 1) AS primary_contacts,
           count(*) FILTER (email LIKE '%@%' AND priority < 100) AS usable_emails
    FROM families LEFT JOIN ${prioritized_contacts} USING (school_id, family_id)
    GROUP BY ALL
)
SELECT family_id, unnest(list_filter([
    if(usable_emails = 0, 'no_email', NULL),
    if(primary_contacts = 0, 'no_primary', NULL),
    if(primary_contacts > 2, 'many_primaries', NULL)
], lambda finding: finding IS NOT NULL)) AS finding, * EXCLUDE (family_id)
FROM counted
