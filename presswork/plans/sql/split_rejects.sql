-- Feed rows that cannot be merged, with the first reason that applies.
WITH d AS (SELECT DISTINCT * FROM feed_records),
tagged AS (
    SELECT d.seq, d.article_url,
           CASE
               WHEN d.article_url IS NULL OR d.article_url = '' THEN 'no_url'
               WHEN coalesce(c.channel_id, 0) <= 0 THEN 'no_channel'
               WHEN d.title IS NULL OR regexp_full_match(d.title, '[\s\pZ\x{85}]*') THEN 'no_title'
               WHEN d.createtime IS NULL THEN 'no_date'
           END AS reason
    FROM d LEFT JOIN channels c ON c.source = d.source
)
SELECT seq, article_url, reason FROM tagged WHERE reason IS NOT NULL
