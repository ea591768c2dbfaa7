-- The regular records, with their cells by heading: in "text" as written, in "cell" with missing values null.
SELECT *, map(header, cells) AS text,
       map(header, list_transform(cells, lambda c: if(c IN ('', 'NA', 'N/A', 'NULL'), NULL, c))) AS cell
FROM ${csv_lines|$1}
WHERE record_no > 0 AND len(cells) = len(header)
