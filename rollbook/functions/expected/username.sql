regexp_replace(${stripped|$1}, '[ ''"]', '', 'g') || '.' || list_transform(
    [replace(replace(replace(replace(replace(${stripped|$2}, '''', ''), 'ä', 'ae'), 'ö', 'oe'), 'ü', 'ue'), 'ß', 'ss')],
    lambda surname: ${joined_surname|surname}
)[1]
