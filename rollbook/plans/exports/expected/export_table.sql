SELECT *, map(list_transform(header, lambda name: replace(name, ' ', '')), cells) AS c
FROM ${csv_rows|$1}
WHERE regexp_extract(split_part(file_path, '/', -1), '^[A-Za-z](\w*[A-Za-z])?') = $1
