SELECT school_id, entity, coalesce(parent_id, '') AS parent_id, reply_id, fetched_at, http_status, body
FROM ${latest_replies|school_id, entity, coalesce(parent_id, '')}
