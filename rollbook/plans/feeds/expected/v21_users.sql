SELECT * EXCLUDE (kind, source_pos) FROM ${user_candidates}
QUALIFY row_number() OVER (PARTITION BY school_id, sourcedId ORDER BY kind DESC, source_pos DESC) = 1
