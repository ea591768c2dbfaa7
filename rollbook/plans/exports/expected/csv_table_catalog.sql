WITH files AS (
    SELECT school_id, file_path,
           regexp_extract(split_part(file_path, '/', -1), '^[A-Za-z](\w*[A-Za-z])?') AS table_name
    FROM export_files
    WHERE ends_with(file_path, '.csv') AND table_name <> ''
), lines AS (
    SELECT *, list_transform(header, lambda name: replace(name, ' ', '')) AS names,
           record_no > 0 AND len(cells) = len(header) AS is_regular
    FROM ${csv_lines|''}
)
SELECT school_id, table_name, count(DISTINCT file_path) AS files, count(DISTINCT names) AS layouts,
       coalesce(array_to_string(list_sort(list_distinct(flatten(list(DISTINCT names)))), ','), '') AS column_names,
       count(*) FILTER (is_regular) AS records,
       count(DISTINCT list_sort(list_filter(list_zip(names, cells), lambda pair: pair[2] <> '')))
           FILTER (is_regular) AS distinct_records,
       count(*) FILTER (len(cells) <> len(header)) AS ragged
FROM files LEFT JOIN lines USING (school_id, file_path)
GROUP BY school_id, table_name
