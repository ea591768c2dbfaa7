SELECT DISTINCT school_id AS school_key, cell['Student_id'] AS Student_id, cell['School_id'] AS School_id,
       ${username|cell['First_name']|cell['Last_name']} || '@student.school.example' AS Username,
       cell['Student_number'] AS Student_number, cell['Dob'] AS Dob, cell['Grade'] AS Grade,
       cell['State_id'] AS State_id, cell['Student_email'] AS Secondary_email, cell['First_name'] AS First_name,
       cell['Last_name'] AS Last_name, cell['Middle_name'] AS Middle_name, cell['Status'] AS Status
FROM ${csv_rows|'students'}
