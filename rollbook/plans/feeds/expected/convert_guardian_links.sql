SELECT DISTINCT school_id AS school_key, cell['Student_id'] AS SIS_ID, cell['Contact_email'] AS Email,
       ${guardian_role|cell['Contact_relationship']} AS Role
FROM ${csv_rows|'students'}
WHERE cell['Contact_email'] IS NOT NULL
