SELECT family_id, school_id,
       if(one = two, one, concat_ws(', ', if(trim(one) <> '', one, NULL), if(trim(two) <> '', two, NULL)))
           AS StreetAddress,
       CASE
           WHEN lower(state_name) LIKE '%massachusetts%' THEN 'MA'
           WHEN lower(state_name) LIKE '%new hampshire%' THEN 'NH'
           WHEN lower(state_name) LIKE '%rhode island%' THEN 'RI'
           ELSE upper(${stripped|coalesce(state_name, '')})
       END AS State,
       town || ', ' || State || ' ' || ${stripped|coalesce(zip, '')[:5]} AS CityStateZip
FROM (
    SELECT *, ${address_case|address} AS one, ${address_case|address2} AS two, ${address_case|city} AS town
    FROM families
)
