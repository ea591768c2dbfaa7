SELECT reply_id,
       replace(array_to_string(list_transform(string_split(body, '\'), lambda piece, place: CASE
           WHEN place = 1 OR NOT regexp_matches(piece, '^u[0-9a-f]{4}') THEN piece
           WHEN starts_with(piece, 'u00') THEN chr(('0x' || piece[2:5])::INT) || piece[6:]
           ELSE piece[6:]
       END), ''), '\', '') AS repaired,
       len(regexp_extract_all(body, '\\u00[0-9a-f]{2}')) AS decoded,
       len(regexp_extract_all(body, '\\u[0-9a-f]{4}')) - decoded AS dropped
FROM (SELECT DISTINCT reply_id, body FROM api_replies WHERE http_status = 200 AND body IS NOT NULL)
