SELECT school_id, class_id AS sourcedId, school_id::VARCHAR AS orgSourcedId, class_name AS title, class_id AS code,
       year_name AS schoolYearSourcedId, '24039' AS subject, NULL::VARCHAR AS grade
FROM classes JOIN ${current_years} USING (school_id)
