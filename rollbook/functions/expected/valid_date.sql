CASE WHEN regexp_full_match($1, '\d{4}-\d{1,2}-\d{1,2}') AND $1 NOT LIKE '0000%' THEN try_cast($1 AS DATE) END
