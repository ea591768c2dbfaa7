SELECT student_id, school_id,
       ${form_answer|'PhotoRelease'|'N'} AS PhotoRelease,
       ${form_answer|'Permission for Nikolaus'|'None'} AS Nikolaus,
       ${form_answer|'Allergies'|''} AS Allergies,
       ${form_answer|'IEP or 504 in regular school'|''} AS IEPor504,
       ${portal_code|student_code} AS PortalCode
FROM students
