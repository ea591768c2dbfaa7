-- DuckDB counts edits in bytes, so each pair's characters are first mapped onto single bytes.
WITH children AS (
    SELECT school_id, student_id, family_id, ${valid_date|details.dob} AS birth_date,
           regexp_extract_all(lower(${single_spaced|concat(details.first_name, ' ', details.last_name)}), '.') AS letters
    FROM students
    WHERE ${stripped|details.first_name} <> '' AND ${stripped|details.last_name} <> ''
), pairs AS (
    SELECT a, b, school_id, birth_date, list_distinct(a.letters || b.letters) AS alphabet
    FROM children a JOIN children b USING (school_id, birth_date)
    WHERE a.student_id < b.student_id
)
SELECT a.student_id AS student_id_a, b.student_id AS student_id_b, school_id, birth_date,
       levenshtein(
           array_to_string(list_transform(a.letters, lambda c: chr(list_position(alphabet, c))), ''),
           array_to_string(list_transform(b.letters, lambda c: chr(list_position(alphabet, c))), '')
       )::INT AS edits,
       (a.family_id = b.family_id) IS TRUE AS same_family
FROM pairs
WHERE edits <= 2
