CASE
    WHEN regexp_matches($1, '^(van|Van|von|Von) ') THEN replace($1, ' ', '')
    WHEN starts_with($1, 'Freiin von ') THEN 'Von' || replace($1[12:], ' ', '-')
    WHEN regexp_matches($1, '^(de|De) | zu | Zu | Nguyen| nguyen') THEN replace($1, ' ', '')
    ELSE replace($1, ' ', '-')
END
