SELECT * FROM families QUALIFY row_number() OVER (PARTITION BY school_id, family_code ORDER BY source_pos DESC) = 1
