SELECT school_id, s.school_id IS NOT NULL AS has_school_row,
       coalesce(self_managed, 0) AS principals,
       coalesce(len(list_filter(school_years, lambda y: y.is_current = '1')), 0) AS current_years,
       year_name AS current_year,
       coalesce(graded, 0) AS graded_students,
       current_years >= 1 AS v21_ready,
       current_years >= 1 AND principals = 1 AS classic_ready
FROM schools s
FULL JOIN (SELECT school_id, count(*) FILTER (manager_id = employee_id) AS self_managed FROM employees GROUP BY 1)
    USING (school_id)
FULL JOIN (SELECT school_id, count(details.grade) AS graded FROM students GROUP BY 1) USING (school_id)
LEFT JOIN ${current_years} USING (school_id)
