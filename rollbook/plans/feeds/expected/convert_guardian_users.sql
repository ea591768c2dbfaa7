SELECT school_key, Email, regexp_extract(${stripped|name}, '(?s)^(.*) ', 1) AS First_Name,
       regexp_extract(${stripped|name}, '[^ ]*$') AS Last_Name, Phone, SIS_ID
FROM (
    SELECT DISTINCT school_id AS school_key, cell['Contact_email'] AS Email, cell['Contact_name'] AS name,
           cell['Contact_phone'] AS Phone, cell['Contact_sis_id'] AS SIS_ID
    FROM ${csv_rows|'students'}
)
WHERE Email IS NOT NULL
