WITH after AS (
    FROM ${api_to_roster_feed}
), before AS (
    SELECT school_id, nullif(COLUMNS(* EXCLUDE (school_id)), '') AS "\0"
    FROM ${v21_users}
    WHERE school_id IN (SELECT school_id FROM after)
)
SELECT school_id, sourcedId,
       CASE WHEN b.school_id IS NULL THEN 'added' WHEN a.school_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       if(change = 'changed', concat_ws(
           ',',
           if(a.username IS DISTINCT FROM b.username, 'username', NULL),
           if(a.familyName IS DISTINCT FROM b.familyName, 'familyName', NULL),
           if(a.givenName IS DISTINCT FROM b.givenName, 'givenName', NULL),
           if(a.activeDirectoryMatchId IS DISTINCT FROM b.activeDirectoryMatchId, 'activeDirectoryMatchId', NULL),
           if(a.email IS DISTINCT FROM b.email, 'email', NULL),
           if(a.phone IS DISTINCT FROM b.phone, 'phone', NULL),
           if(a.userNumber IS DISTINCT FROM b.userNumber, 'userNumber', NULL)
       ), NULL) AS changed_columns,
       b.username AS old_username, a.username AS new_username
FROM before b FULL JOIN after a USING (school_id, sourcedId)
WHERE changed_columns IS DISTINCT FROM ''
