WITH first_files AS (
    SELECT min(file_path) FROM export_files
    WHERE ends_with(file_path, '.csv')
      AND regexp_extract(split_part(file_path, '/', -1), '^[A-Za-z](\w*[A-Za-z])?') = 'Volunteer_Signups'
    GROUP BY school_id
), deduplicated AS (
    FROM ${export_table|'Volunteer_Signups'}
    QUALIFY record_no = min(record_no) OVER (PARTITION BY file_path, cells) OR file_path NOT IN (FROM first_files)
), remaining AS (
    FROM deduplicated QUALIFY record_no > min(record_no) OVER (PARTITION BY file_path)
)
SELECT school_id, c['ParentEmail'] AS ParentEmail, c['TaskName'] AS TaskName, c['ShiftDate'] AS ShiftDate,
       c['ShiftHours'] AS ShiftHours
FROM remaining
WHERE c['Confirmed'] = 'Yes' AND c['ParentEmail'] LIKE '%@%'
