SELECT school_id, class_id AS sourcedId, school_id::VARCHAR AS orgSourcedId,
       class_name || if(section_label <> '', '-' || section_label, '') AS title,
       year_name AS sessionSourcedIds, class_id AS courseSourcedId, class_id AS code
FROM classes JOIN ${current_years} USING (school_id)
