SELECT to_timestamp(epoch_ms(fetched_at) // 3600000 * 3600) AS hour_start, entity, count(*) AS replies,
       count(*) FILTER (http_status = 204) AS no_data,
       count(*) FILTER (http_status IS NULL OR http_status NOT IN (200, 204)) AS failed,
       count(*) FILTER (http_status = 200 AND NOT usable) AS malformed
FROM ${read_replies}
GROUP BY ALL
