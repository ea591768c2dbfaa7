if(regexp_full_match($1, '-?\d{1,9}(\.\d{1,2})?'), try_cast($1 AS DECIMAL(18, 2)), NULL)
