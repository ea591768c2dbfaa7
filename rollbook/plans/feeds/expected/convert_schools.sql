SELECT school_id AS school_key, cell['School_id'] AS School_id, cell['School_name'] AS School_name,
       r.school_id AS School_number, cell['Low_grade'] AS Low_grade, cell['High_grade'] AS High_grade,
       cell['Principal'] AS Principal, 'principal@school.example' AS Principal_email
FROM ${csv_rows|'schools'} r
