list_append(
    list_transform(list_filter(custom_fields, lambda f: f.field_name = $1), lambda f: f.field_value), $2
)[1]
