nullif(try_cast(regexp_extract($1, '^[0-9]{1,9}$') AS BIGINT), 0)
