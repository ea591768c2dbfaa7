SELECT *, lower(EmailAddress) AS address FROM ${student_account_list}
