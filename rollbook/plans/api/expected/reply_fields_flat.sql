SELECT reply_id, record_no, regexp_replace(leaf.fullkey[3:], '\[(\d+)\]', '.\1', 'g') AS field, school_id, entity,
       parent_id, record_key, leaf.value ->> '$' AS value
FROM ${keyed_records}, json_tree(record) leaf
WHERE leaf.type NOT IN ('OBJECT', 'ARRAY')
