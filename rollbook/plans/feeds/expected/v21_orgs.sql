SELECT school_id, school_id::VARCHAR AS sourcedId, school_name AS name, 'school' AS type,
       NULL::VARCHAR AS parentSourcedId
FROM schools
