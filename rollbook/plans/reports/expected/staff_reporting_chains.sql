-- Walks down from where chains end. Whoever is not reached that way hangs on a loop.
WITH RECURSIVE settled(school_id, employee_id, status, principal_id, depth) AS (
    SELECT school_id, employee_id, 'ok', employee_id, 0 FROM employees WHERE manager_id = employee_id
    UNION ALL
    SELECT school_id, employee_id, 'broken', NULL, NULL
    FROM employees e ANTI JOIN employees m ON m.school_id = e.school_id AND m.employee_id = e.manager_id
    UNION ALL
    SELECT e.school_id, e.employee_id, status, principal_id, depth + 1
    FROM settled s JOIN employees e ON e.school_id = s.school_id AND e.manager_id = s.employee_id
    WHERE e.manager_id <> e.employee_id
)
SELECT employee_id, school_id, coalesce(status, 'cycle') AS status, principal_id, depth
FROM employees LEFT JOIN settled USING (school_id, employee_id)
