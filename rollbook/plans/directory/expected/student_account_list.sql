SELECT DISTINCT school_id, address AS EmailAddress, student_code AS SourceId, last_name AS LastName,
       first_name AS FirstName
FROM ${graded_students}
