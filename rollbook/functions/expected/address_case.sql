array_to_string(list_transform(
    string_split(regexp_replace(${stripped|coalesce($1, '')}, '[^A-Za-z0-9&#.-]', ' ', 'g'), ' '),
    lambda word: upper(word[:1]) || lower(word[2:])
), ' ')
