WITH lines AS (
    SELECT file_path, record_no > 0 AS is_data, unnest(cells) AS cell, unnest(header) AS column_name,
           generate_subscripts(header, 1)::INT AS column_no
    FROM ${csv_lines|''}
    WHERE len(cells) = len(header)
), filled AS (
    SELECT *, if(is_data AND cell NOT IN ('', 'NA', 'N/A', 'NULL'), cell, NULL) AS value FROM lines
)
SELECT file_path, column_no, column_name,
       CASE
           WHEN count(value) = 0 THEN 'empty'
           WHEN bool_and(regexp_full_match(value, '[+-]?\d{1,18}')) THEN 'bigint'
           WHEN bool_and(regexp_full_match(value, '[+-]?\d+(\.\d+)?')) THEN 'double'
           ELSE 'string'
       END AS inferred_type,
       count(*) FILTER (is_data) AS cells, count(*) FILTER (is_data AND value IS NULL) AS null_cells
FROM filled
GROUP BY file_path, column_no, column_name
