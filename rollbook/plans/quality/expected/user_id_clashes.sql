SELECT school_id, sourcedId, bool_or(kind = 1) AS as_contact, bool_or(kind = 2) AS as_student,
       bool_or(kind = 3) AS as_teacher, if(max(kind) = 3, 'teacher', 'student') AS winner
FROM ${user_candidates}
GROUP BY school_id, sourcedId
HAVING count(DISTINCT kind) > 1
