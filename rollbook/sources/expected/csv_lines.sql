-- Every record of the CSV files whose name starts with the argument; the header is record 0.
WITH files AS (
    SELECT file_path, school_id,
           regexp_extract_all(regexp_replace(file_text, '^\x{feff}', ''), '(?:[^"\r\n]|"[^"]*")+') AS records
    FROM export_files
    WHERE starts_with(split_part(file_path, '/', -1), $1) AND ends_with(file_path, '.csv')
), records AS (
    SELECT file_path, school_id, unnest(records) AS record, generate_subscripts(records, 1) - 1 AS record_no FROM files
), split AS (
    SELECT file_path, school_id, record_no, list_transform(
        regexp_extract_all(',' || record, ',((?:"[^"]*")+|[^,]*)', 1),
        lambda cell: if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell)
    ) AS cells
    FROM records
)
SELECT *, first(cells) OVER (PARTITION BY file_path ORDER BY record_no) AS header FROM split
