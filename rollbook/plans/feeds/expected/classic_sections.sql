SELECT class_id AS Section_id, school_id AS School_id, nullif(nullif(primary_staff_id, ''), '0') AS Teacher_id,
       class_name || if(section_label <> '', '-' || section_label, '') AS Name,
       CASE term_length WHEN 'First' THEN 'S1' WHEN 'Second' THEN 'S2' WHEN 'Full Year' THEN 'Year' ELSE term_length END
           AS Term_name,
       strftime(if(term_length = 'Second', q3, q1), '%m/%d/%Y') AS Term_start,
       strftime(if(term_length = 'First', q3 - 7, NULL), '%m/%d/%Y') AS Term_end,
       class_name AS Course_name, 'Language' AS Subject,
       if(class_name IN ('Beginner''s Class', 'Conversation Class German'), 'Adlt', 'GP') AS Period,
       'Active' AS Status
FROM classes JOIN ${current_years} USING (school_id)
