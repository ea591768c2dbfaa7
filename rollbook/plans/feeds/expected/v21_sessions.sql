SELECT school_id, year_name AS sourcedId, year_name AS title, 'schoolYear' AS type, year(q1)::INT AS schoolYear,
       q1 AS startDate, last_day AS endDate
FROM ${current_years}
