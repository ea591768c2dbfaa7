SELECT school_id AS school_key, cell['Section_id'] AS Section_id, cell['School_id'] AS School_id,
       cell['Teacher_id'] AS Teacher_id, cell['Name'] AS Name, cell['Term_name'] AS Term_name,
       cell['Term_start'] AS Term_start, cell['Term_end'] AS Term_end, cell['Course_name'] AS Course_name,
       cell['Subject'] AS Subject, cell['Period'] AS Period, 'Active' AS Status
FROM ${csv_rows|'sections'}
