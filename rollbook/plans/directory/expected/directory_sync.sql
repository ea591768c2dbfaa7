SELECT school_id, user_principal_name, coalesce(action = 'enable', account_enabled) AS account_enabled,
       coalesce(action || 'd', 'none') AS change
FROM directory_users LEFT JOIN ${account_status_plan} USING (school_id, user_principal_name)
UNION ALL
SELECT DISTINCT school_id, address, true, 'created'
FROM ${listed_addresses} ANTI JOIN ${directory_addresses} USING (school_id, address)
