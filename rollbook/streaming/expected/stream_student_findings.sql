WITH names AS (
    SELECT *, unnest(['FirstName', 'LastName']) AS field, unnest([first_name, last_name]) AS value
    FROM ${student_sightings}
)
SELECT school_id, student_id, rule, field, value, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM (SELECT *, unnest(${name_problems|value|field = 'FirstName'}) AS rule FROM names)
GROUP BY ALL
