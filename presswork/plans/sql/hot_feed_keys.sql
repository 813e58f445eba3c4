-- The ten natural keys re-posted from the most distinct URLs.
WITH d AS (SELECT DISTINCT * FROM feed_records WHERE title IS NOT NULL AND createtime IS NOT NULL),
k AS (
    SELECT source, substring(title, 1, 200) AS title, tags, createtime,
           count(DISTINCT article_url) AS n_urls, count(*) AS n_records, min(seq) AS first_seq
    FROM d GROUP BY source, substring(title, 1, 200), tags, createtime
)
SELECT source, title, tags, createtime, n_urls, n_records
FROM k ORDER BY n_urls DESC, first_seq ASC LIMIT 10
