SELECT *, lower(user_principal_name) AS address FROM directory_users
