CASE
    WHEN $1 = 'Preschool' THEN 'Prekindergarten'
    WHEN $1 = 'Kindergarten' THEN $1
    WHEN $1 IN ('1st', '2nd', '3rd', '4th', '5th', '6th', '7th', '8th', '9th - DSD 1') THEN $1[:1]
    WHEN $1 IN ('10th - DSD 2 y1', '11th - DSD 2 y2') THEN $1[:2]
    WHEN $1 = '10th (no DSD 2)' THEN '12'
END
