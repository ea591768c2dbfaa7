WITH stored AS (
    SELECT p.school_id, p.entity, p.parent_id, unnest(records) AS r, generate_subscripts(records, 1) AS place
    FROM ${complete_pulls} p JOIN ${read_replies} USING (reply_id)
    WHERE age = 1
), fresh AS (
    SELECT *, r ->> 'ID' AS id, r ->> 'FirstName' AS first_name, r ->> 'LastName' AS last_name
    FROM stored
    WHERE school_id IN (SELECT school_id FROM stored WHERE entity = 'years' AND try_cast(r ->> 'Current' AS INT) = 1)
), family_contacts AS (
    SELECT c.school_id, c.id AS contact_id, f.place * 1000000 + c.place AS source_pos, c.first_name, c.last_name,
           c.r ->> 'Email' AS email, c.r ->> 'CellPhone' AS cell_phone, c.r ->> 'WorkPhone' AS work_phone,
           c.r ->> 'HomePhone' AS home_phone
    FROM fresh c JOIN fresh f ON f.school_id = c.school_id AND f.id = c.parent_id
    WHERE c.entity = 'family_contacts' AND f.entity = 'families'
), students AS (
    SELECT s.school_id, s.id AS student_id, NULL AS student_code,
           {'first_name': d.first_name, 'last_name': d.last_name, 'grade': d.r ->> 'Grade'} AS details
    FROM fresh s JOIN fresh d ON d.school_id = s.school_id AND d.parent_id = s.id
    WHERE s.entity = 'students' AND d.entity = 'student_details'
), employees AS (
    SELECT school_id, id AS employee_id, first_name, last_name, r ->> 'Email1' AS email,
           r ->> 'Position' AS job_position, try_cast(r ->> 'Active' AS INT) AS is_active,
           try_cast(r ->> 'Current' AS INT) AS is_current
    FROM fresh
    WHERE entity = 'employees' AND job_position IN ('Teacher', 'Substitute') AND is_active = 1 AND is_current = 1
      AND (ends_with(${stripped|email}, '@school.example') OR first_name || last_name IS NOT NULL)
    QUALIFY place = max(place) OVER (PARTITION BY school_id, id)
)
SELECT school_id, nullif(COLUMNS(* EXCLUDE (school_id)), '') AS "\0" FROM ${v21_users} WHERE sourcedId IS NOT NULL
