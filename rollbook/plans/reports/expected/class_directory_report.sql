WITH entries AS (
    SELECT *, unnest(directory_ids) AS student_id, generate_subscripts(directory_ids, 1)::INT AS entry_no,
           ${single_spaced|coalesce(primary_teacher, '')} AS teacher
    FROM classes
), pupils AS (
    SELECT school_id, student_id, details.code[:7] AS family_code, ${stripped|details.code} AS code,
           ${stripped|coalesce(details.first_name, '')} AS given, ${stripped|coalesce(details.last_name, '')} AS surname,
           replace(surname, '''', '') AS bare_surname
    FROM students
)
SELECT school_id, class_id, entry_no, student_id, surname AS StudentLastName, given AS StudentFirstName,
       surname || ', ' || given AS StudentName, ${stripped|coalesce(class_name, '')} AS Class,
       ${stripped|coalesce(facility.room, '')} AS Room, regexp_extract(teacher, ' (.*)', 1) AS TeacherLastName,
       split_part(teacher, ' ', 1) AS TeacherFirstName, TeacherLastName || ', ' || TeacherFirstName AS TeacherName,
       regexp_replace(given, '[ '']', '', 'g') || '.' || ${joined_surname|bare_surname} || '@student.school.example'
           AS StudentEmail,
       family_code AS FamilyID, code AS StudentCode, ${portal_code|code} AS PortalCode,
       coalesce(Nikolaus, '') AS Nikolaus, Parent1LastName, Parent1FirstName, Parent2LastName, Parent2FirstName,
       ${stripped|coalesce(family_name, '')} AS ParentNames,
       if(lower(surname) <> lower(Parent1LastName), surname, '') AS StudentLastNameIfDifferent1,
       if(lower(surname) <> lower(Parent2LastName) AND Parent2LastName <> '', surname, '')
           AS StudentLastNameIfDifferent2,
       PrimaryParentEmail, SecondaryParentEmail, TertiaryParentEmail, StreetAddress, CityStateZip
FROM entries
JOIN pupils USING (school_id, student_id)
JOIN ${student_form_fields} USING (school_id, student_id)
JOIN ${families_by_code} USING (school_id, family_code)
JOIN ${family_ranked_contacts} USING (school_id, family_id)
JOIN ${family_mailing_addresses} USING (school_id, family_id)
SEMI JOIN (FROM family_contacts WHERE primary_parent = 1) USING (school_id, family_id)
WHERE PrimaryParentEmail <> ''
