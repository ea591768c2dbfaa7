SELECT school_id, if(class_id IS NULL, 'school', 'class') AS level, coalesce(class_id, '') AS class_id,
       count(DISTINCT student_id) AS students, count(DISTINCT family_id) AS families,
       count(DISTINCT student_id) FILTER (lower(${stripped|Allergies}) NOT IN ('', 'none')) AS with_allergies,
       count(DISTINCT student_id) FILTER (PhotoRelease IS DISTINCT FROM 'Y') AS without_photo_release,
       count(DISTINCT student_id) FILTER (
           concat(PrimaryParentEmail, SecondaryParentEmail, TertiaryParentEmail) NOT LIKE '%@%'
       ) AS without_parent_email
FROM ${registration_report} JOIN students USING (school_id, student_id)
GROUP BY GROUPING SETS ((school_id, class_id), (school_id))
