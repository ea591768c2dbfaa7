SELECT DISTINCT school_id, email
FROM (SELECT school_id, lower(${stripped|c['BuyerEmail']}) AS email FROM ${export_table|'Orders'})
ANTI JOIN (
    SELECT school_id, lower(${stripped|c['ParentEmail']}) AS email
    FROM ${export_table|'Volunteer_Signups'}
    WHERE c['Confirmed'] = 'Yes'
) USING (school_id, email)
WHERE email LIKE '%@%'
