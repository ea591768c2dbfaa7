SELECT school_id, student_id AS userSourcedId, contact_id AS relationshipUserSourcedId,
       CASE
           WHEN kin IN ('Mother', 'Father', 'Parents', 'Stepmother', 'Stepfather', '') OR kin IS NULL THEN 'parent'
           WHEN kin IN ('Grandmother', 'Grandfather', 'Grandparents', 'Aunt', 'Uncle', 'Sibling', 'Relative')
               THEN 'relative'
           WHEN kin IN ('Nanny', 'DayCare Provider', 'Helper') THEN 'aide'
           WHEN kin = 'Partner' THEN 'guardian'
           ELSE 'other'
       END AS relationshipRole
FROM (
    SELECT *, ${stripped|relation} AS kin
    FROM ${students_with_contacts|email <> '' AND first_name <> '' AND last_name <> ''}
)
