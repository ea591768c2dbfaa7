(100 * try_cast(regexp_extract($1, '^-?[0-9]{1,9}(\.[0-9]{1,2})?$') AS DECIMAL(18, 2)))::BIGINT
