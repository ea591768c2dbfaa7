SELECT school_id, id AS userSourcedId, school_id::VARCHAR AS orgSourcedId, coalesce(role, 'student') AS role,
       NULL::VARCHAR AS sessionSourcedIds, NULL::VARCHAR AS grade, NULL::VARCHAR AS isPrimary,
       NULL::VARCHAR AS roleStartDate, NULL::VARCHAR AS roleEndDate
FROM (SELECT school_id, student_id AS id FROM ${graded_students})
FULL JOIN (SELECT school_id, employee_id AS id, role FROM ${active_teachers}) USING (school_id, id)
