SELECT school_id, address AS user_principal_name, FirstName AS first_name, LastName AS last_name,
       if(known, 'reset', 'missing') AS action
FROM ${listed_addresses}
LEFT JOIN (SELECT DISTINCT school_id, address, true AS known FROM ${directory_addresses}) USING (school_id, address)
