SELECT DISTINCT *, if(primary_parent = 1, 1, coalesce(list_position(
    ['Parents', 'Mother', 'Father', 'Grandmother', 'Grandfather', 'Stepmother', 'Stepfather', 'Aunt', 'Uncle',
     'Relative'],
    relation
), 100)) AS priority
FROM family_contacts
