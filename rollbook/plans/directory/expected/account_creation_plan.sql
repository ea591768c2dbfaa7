SELECT school_id, address AS user_principal_name, FirstName || ' ' || LastName AS display_name,
       FirstName AS given_name, LastName AS surname, split_part(address, '@', 1) AS mail_nickname,
       'STANDARDWOFFPACK_STUDENT' AS license, 'Minor' AS age_group, 'US' AS usage_location, group_id,
       count(*) OVER (PARTITION BY school_id, address) AS claimants
FROM ${listed_addresses}
JOIN (
    SELECT school_id, min(group_id) AS group_id FROM directory_groups WHERE display_name = 'New Students' GROUP BY 1
) USING (school_id)
ANTI JOIN ${directory_addresses} USING (school_id, address)
QUALIFY row_number() OVER (PARTITION BY school_id, address ORDER BY SourceId NULLS LAST, LastName, FirstName) = 1
