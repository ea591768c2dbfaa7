SELECT * EXCLUDE (body, records), coalesce(record ->> 'ID', parent_id, school_id::VARCHAR) AS record_key
FROM (SELECT *, unnest(records) AS record, generate_subscripts(records, 1)::INT AS record_no FROM ${read_replies})
