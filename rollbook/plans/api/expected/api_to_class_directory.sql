WITH answers AS MATERIALIZED (
    FROM ${latest_replies|school_id, pull_id, entity, parent_id}
    WHERE pull_id IS NOT NULL AND (parent_id IS NULL) = (entity IN ('families', 'classes'))
), chosen AS MATERIALIZED (
    SELECT school_id, max(pull_id) AS pull_id
    FROM (
        SELECT school_id, pull_id FROM ${api_crawl} WHERE entity IN ('families', 'classes', 'family_contacts')
        GROUP BY ALL HAVING bool_and(reply_id IS NOT NULL)
    )
    GROUP BY school_id
), fresh AS MATERIALIZED (
    SELECT *, r ->> 'ID' AS id,
           place = max(place) OVER (PARTITION BY school_id, entity, coalesce(parent_id, r ->> 'ID')) AS is_last
    FROM (
        SELECT school_id, entity, parent_id, unnest(records) AS r, generate_subscripts(records, 1) AS place
        FROM answers JOIN chosen USING (school_id, pull_id)
    )
), failed AS (
    SELECT school_id, parent_id AS id
    FROM api_replies JOIN chosen USING (school_id, pull_id) ANTI JOIN answers USING (school_id, pull_id, entity, parent_id)
    WHERE entity IN ('student_details', 'student_custom_fields')
), printable AS (
    SELECT school_id, parent_id AS id FROM answers JOIN chosen USING (school_id, pull_id)
    WHERE entity IN ('class_details', 'class_students') GROUP BY ALL HAVING count(*) = 2
    EXCEPT
    SELECT school_id, parent_id FROM fresh SEMI JOIN failed USING (school_id, id) WHERE entity = 'class_students'
), classes AS (
    SELECT c.school_id, c.id AS class_id, c.r ->> 'Name' AS class_name, c.r ->> 'PrimaryTeacher' AS primary_teacher,
           {'room': d.r ->> '$.Facility.Name'} AS facility,
           (SELECT list(e.id ORDER BY e.place) FROM fresh e
            WHERE e.school_id = c.school_id AND e.parent_id = c.id AND e.entity = 'class_students') AS directory_ids
    FROM (FROM fresh SEMI JOIN printable USING (school_id, id) WHERE entity = 'classes' AND is_last) c
    LEFT JOIN fresh d ON d.school_id = c.school_id AND d.parent_id = c.id AND d.entity = 'class_details' AND d.is_last
), students AS (
    SELECT d.school_id, d.parent_id AS student_id, d.r ->> 'Code' AS student_code,
           {'first_name': d.r ->> 'FirstName', 'last_name': d.r ->> 'LastName', 'code': d.r ->> 'Code'} AS details,
           list_transform(json_extract(f.r, '$.Local.General[*]'),
                          lambda a: {'field_name': a ->> 'Name', 'field_value': a ->> 'Value'}) AS custom_fields
    FROM (FROM fresh WHERE entity = 'student_details' AND is_last) d
    LEFT JOIN (FROM fresh WHERE entity = 'student_custom_fields' AND is_last) f USING (school_id, parent_id)
), families AS (
    SELECT school_id, id AS family_id, place AS source_pos, r ->> 'Code' AS family_code, r ->> 'Name' AS family_name,
           r ->> 'Address' AS address, r ->> 'Address2' AS address2, r ->> 'City' AS city, r ->> 'State' AS state_name,
           r ->> 'ZIP' AS zip
    FROM fresh WHERE entity = 'families' AND is_last AND id IS NOT NULL
), family_contacts AS (
    SELECT school_id, parent_id AS family_id, id AS contact_id, place AS source_pos, r ->> 'FirstName' AS first_name,
           r ->> 'LastName' AS last_name, r ->> 'Email' AS email, r ->> 'Relation' AS relation,
           try_cast(r ->> 'PrimaryParent' AS INT) AS primary_parent
    FROM fresh WHERE entity = 'family_contacts'
)
FROM chosen JOIN ${class_directory_report} USING (school_id)
