SELECT employee_id, school_id,
       if(generated, made_up, replace(own, '@school.example', '')) AS username,
       if(generated, made_up || '@school.example', own) AS address,
       generated AS is_generated,
       CASE coalesce(${stripped|job_position}, 'Teacher')
           WHEN 'Teacher' THEN 'teacher' WHEN 'Substitute' THEN 'substitute' ELSE 'other'
       END AS role
FROM (
    SELECT *, ${stripped|email} AS own, ${username|first_name|last_name} AS made_up,
           ends_with(own, '@school.example') IS NOT TRUE AS generated
    FROM employees
)
