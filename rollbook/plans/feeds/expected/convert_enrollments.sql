SELECT school_id AS school_key, nullif(text['School_id'], '') AS School_id,
       nullif(text['Section_id'], '') AS Section_id, nullif(text['Student_id'], '') AS Student_id
FROM ${csv_rows|'enrollments'}
