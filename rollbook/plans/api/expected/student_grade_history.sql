WITH marked AS (
    SELECT *, row_number() OVER seen = 1 OR lag(grade) OVER seen IS DISTINCT FROM grade AS starts
    FROM ${student_sightings}
    WINDOW seen AS (PARTITION BY school_id, student_id ORDER BY fetched_at, reply_id)
), numbered AS (
    SELECT *, (sum(starts::INT) OVER (PARTITION BY school_id, student_id ORDER BY fetched_at, reply_id))::INT AS version
    FROM marked
)
SELECT school_id, student_id, version, grade, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY school_id, student_id ORDER BY version) AS valid_to,
       count(*) AS observations
FROM numbered
GROUP BY school_id, student_id, version, grade
