-- The rules that a first or last name breaks.
list_filter([
    if($1 <> ${stripped|$1}, 'student_padding', NULL),
    if(regexp_matches($1, '[(),/]| - '), 'student_characters', NULL),
    if($2 AND contains(${stripped|$1}, '  '), 'double_space', NULL),
    if(NOT ($2) AND contains(${stripped|$1}, ' ') AND NOT regexp_matches(lower($1), '(zu|von|van|de) '),
       'surname_space', NULL)
], lambda rule: rule IS NOT NULL)
