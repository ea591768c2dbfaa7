CASE
    WHEN ${stripped|$1} IN ('Grandmother', 'Grandfather', 'Grandparents', 'Aunt', 'Uncle', 'Sibling', 'Relative')
        THEN 'Relative'
    WHEN ${stripped|$1} = 'Nanny' THEN 'Aide'
    WHEN ${stripped|$1} IN ('Close Friend', 'Colleague', 'Not Defined') THEN 'Other'
    ELSE 'Parent'
END
