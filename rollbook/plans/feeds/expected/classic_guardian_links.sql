SELECT *, row_number() OVER (PARTITION BY school_id ORDER BY SIS_ID, Email, Role) AS line_no
FROM (
    SELECT DISTINCT school_id, student_id AS SIS_ID, email AS Email, ${guardian_role|relation} AS Role
    FROM ${students_with_contacts|primary_parent = 1 AND email <> ''}
)
