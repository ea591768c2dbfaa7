SELECT school_id, user_principal_name, account_enabled AS was_enabled, if(listed, 'enable', 'disable') AS action
FROM ${directory_addresses}
LEFT JOIN (SELECT DISTINCT school_id, address, true AS listed FROM ${listed_addresses}) USING (school_id, address)
WHERE ends_with(address, '@student.school.example')
  AND account_enabled IS DISTINCT FROM (listed IS TRUE)
  AND school_id IN (SELECT school_id FROM ${student_account_list})
