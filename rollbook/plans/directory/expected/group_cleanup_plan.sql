SELECT group_id, school_id, display_name FROM directory_groups WHERE starts_with(display_name, 'Exp0824_')
