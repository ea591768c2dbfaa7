CASE WHEN $1 = '' THEN '' ELSE array_to_string(list_transform(
    regexp_extract_all($1, '(?s).'),
    lambda c: CASE c WHEN 'z' THEN 'a' WHEN 'Z' THEN 'A' WHEN '9' THEN '0' WHEN '-' THEN '~' ELSE chr(ord(c) + 1) END
), '') END
