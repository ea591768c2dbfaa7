-- The requests of complete pulls, with age 1 for a school's newest.
SELECT *, dense_rank() OVER (PARTITION BY school_id ORDER BY pull_id DESC) AS age
FROM (FROM ${api_crawl} QUALIFY bool_and(reply_id IS NOT NULL) OVER (PARTITION BY school_id, pull_id))
