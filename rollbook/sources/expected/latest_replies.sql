FROM ${read_replies} WHERE usable QUALIFY row_number() OVER (PARTITION BY $1 ORDER BY fetched_at DESC, reply_id DESC) = 1
