WITH routes AS (
    SELECT s.student_id, s.school_id, own.family_id AS by_id, by_list, coded.family_id AS by_code,
           coalesce(lists, 0) AS listed_in
    FROM students s
    LEFT JOIN families own ON own.school_id = s.school_id AND own.family_id = s.family_id
    LEFT JOIN ${families_by_code} coded ON coded.school_id = s.school_id AND coded.family_code = student_code[:7]
    LEFT JOIN (
        SELECT school_id, student_id, min(family_id) AS by_list, count(DISTINCT family_id) AS lists
        FROM (SELECT school_id, family_id, unnest(student_ids) AS student_id FROM families)
        GROUP BY ALL
    ) listed ON listed.school_id = s.school_id AND listed.student_id = s.student_id
)
SELECT *, if(by_id <> by_list OR by_id <> by_code OR by_list <> by_code OR listed_in > 1, 'conflict', 'incomplete')
    AS finding
FROM routes
WHERE (by_id = by_list AND by_list = by_code AND listed_in = 1) IS NOT TRUE
