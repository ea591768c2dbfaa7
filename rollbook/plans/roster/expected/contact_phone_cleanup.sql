SELECT school_id, source_pos, contact_id,
       CASE WHEN cell_phone <> '' THEN 'cell' WHEN work_phone <> '' THEN 'work' WHEN home_phone <> '' THEN 'home' END
           AS phone_kind,
       ${stripped|regexp_replace(number, '[-() ]', '', 'g')} AS compact_phone,
       CASE
           WHEN regexp_full_match(bare, '(\+?1)?[2-9]\d\d[2-9]\d{6}') THEN '+1' || right(bare, 10)
           WHEN regexp_full_match(bare, '\+[2-9]\d{7,14}') THEN bare
       END AS e164_phone
FROM (
    SELECT DISTINCT *, coalesce(nullif(cell_phone, ''), nullif(work_phone, ''), nullif(home_phone, '')) AS number,
           regexp_replace(${single_spaced|number}, '[-.() ]', '', 'g') AS bare
    FROM family_contacts
)
