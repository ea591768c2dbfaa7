WITH orders AS (FROM ${csv_rows|'Orders'}), payments AS (FROM ${csv_rows|'Payments'}), shared AS (
    SELECT coalesce(list(name), []) AS names
    FROM (
        SELECT lower(unnest(header)) AS name FROM ${csv_lines|'Orders'}
        INTERSECT
        SELECT lower(unnest(list_filter(header, lambda name: name <> 'Order Number'))) FROM ${csv_lines|'Payments'}
    )
)
SELECT l.school_id, l.cell['Order Number'] AS Order_Number,
       array_to_string(list_sort(
           [e.key || if(lower(e.key) IN names, '_x', '') || '=' || e.value
            FOR e IN map_entries(l.cell) IF e.value IS NOT NULL]
           || coalesce([e.key || if(lower(e.key) IN names, '_y', '') || '=' || e.value
                        FOR e IN map_entries(r.cell) IF e.value IS NOT NULL AND e.key <> 'Order Number'], [])), '|')
           AS cells
FROM shared, orders l
LEFT JOIN payments r ON l.school_id = r.school_id AND l.cell['Order Number'] = r.cell['Order Number']
