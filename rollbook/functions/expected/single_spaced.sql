trim(regexp_replace($1, '[\pZ\x09-\x0d\x1c-\x1f\x85]+', ' ', 'g'), ' ')
