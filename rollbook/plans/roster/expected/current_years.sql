SELECT school_id, y.year_name, ${valid_date|y.q1_start} AS q1, ${valid_date|y.q3_start} AS q3,
       ${valid_date|y.end_date} AS last_day
FROM (SELECT school_id, list_filter(school_years, lambda y: y.is_current = '1')[1] AS y FROM schools)
WHERE y IS NOT NULL
