-- Each reply once, with whether it is usable and the list of its records.
WITH checked AS (
    SELECT DISTINCT *, if(http_status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*[\[{]'), body, NULL) AS text
    FROM api_replies
), located AS (
    SELECT *, if(entity = 'classes', text::JSON -> 'Period', text::JSON) AS holder FROM checked
)
SELECT * EXCLUDE (text, holder), text IS NOT NULL OR http_status IS NOT DISTINCT FROM 204 AS usable,
       list_filter(if(json_type(holder) = 'ARRAY', holder -> '$[*]', [holder]), lambda r: json_type(r) = 'OBJECT')
           AS records
FROM located
