SELECT school_id AS school_key, cell['Teacher_id'] AS Teacher_id, cell['School_id'] AS School_id,
       CASE
           WHEN ends_with(${stripped|cell['Teacher_email']}, '@school.example') THEN ${stripped|cell['Teacher_email']}
           ELSE ${username|cell['First_name']|cell['Last_name']} || '@school.example'
       END AS Teacher_email,
       Teacher_email AS Username, cell['Title'] AS Title, cell['Last_name'] AS Last_name,
       cell['First_name'] AS First_name
FROM ${csv_rows|'teachers'}
