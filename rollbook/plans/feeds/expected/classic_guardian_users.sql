WITH numbers AS (
    SELECT *, unnest([1, 2, 3]) AS kind, unnest([work_phone, home_phone, cell_phone]) AS number
    FROM family_contacts
    WHERE primary_parent = 1 AND email <> '' AND first_name <> '' AND last_name <> ''
), winners AS (
    SELECT DISTINCT school_id, email AS Email, ${stripped|first_name} AS First_Name,
           ${stripped|last_name} AS Last_Name, ${stripped|regexp_replace(number, '[-() ]', '', 'g')} AS Phone,
           contact_id AS SIS_ID
    FROM numbers
    WHERE number <> ''
    QUALIFY row_number() OVER (PARTITION BY school_id, contact_id, kind ORDER BY source_pos DESC) = 1
)
SELECT *, row_number() OVER (PARTITION BY school_id ORDER BY SIS_ID, Phone, Email, First_Name, Last_Name) AS line_no
FROM winners
