SELECT school_id, student_id, class_id, s.last_name AS StudentLastName, s.first_name AS StudentFirstName,
       s.last_name || ', ' || s.first_name AS StudentName, Allergies, IEPor504, Nikolaus, PhotoRelease,
       replace(if(e.class_name LIKE '%DSD I%', replace(e.class_name, ' Jahr', 'J'), e.class_name), '/', '.') AS Class,
       c.facility.room AS Room, t.last_name AS TeacherLastName, t.first_name AS TeacherFirstName,
       t.last_name || ', ' || t.first_name AS TeacherName, a.address AS StudentEmail, family_code AS FamilyCode,
       student_code AS StudentCode, PortalCode, Parent1LastName, Parent1FirstName, Parent2LastName,
       Parent2FirstName, family_name AS ParentNames,
       if(primary_contacts >= 1 AND Parent1LastName IS DISTINCT FROM s.last_name, s.last_name, NULL)
           AS StudentLastNameIfDifferent1,
       if(primary_contacts >= 2 AND Parent2LastName IS DISTINCT FROM s.last_name, s.last_name, NULL)
           AS StudentLastNameIfDifferent2,
       PrimaryParentEmail, SecondaryParentEmail, TertiaryParentEmail, f.address AS StreetAddress,
       city || ', ' || state_name || ' ' || zip AS CityStateZip
FROM student_classes e
JOIN students s USING (school_id, student_id)
JOIN ${student_addresses} a USING (school_id, student_id)
JOIN ${student_form_fields} USING (school_id, student_id)
JOIN classes c USING (school_id, class_id)
JOIN (SELECT *, employee_id AS primary_staff_id FROM employees) t USING (school_id, primary_staff_id)
JOIN families f USING (school_id, family_id)
JOIN ${family_parent_slots} USING (school_id, family_id)
QUALIFY row_number() OVER (PARTITION BY school_id, student_id, class_id ORDER BY e.source_pos DESC) = 1
