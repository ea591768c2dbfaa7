SELECT school_id, TaskName, count(*) AS shifts, count(DISTINCT volunteer) AS volunteers,
       coalesce(sum(longest), 0)::DECIMAL(18, 2) AS hours
FROM (
    SELECT school_id, c['TaskName'] AS TaskName, c['ParentEmail'] AS volunteer, c['ShiftDate'] AS day,
           max(try_cast(c['ShiftHours'] AS DECIMAL(6, 2))) AS longest
    FROM ${export_table|'Volunteer_Signups'}
    WHERE c['Confirmed'] = 'Yes' AND c['TaskName'] <> ''
    GROUP BY ALL
)
GROUP BY ALL
