-- First load into empty tables: the highest seq of each key creates it and ids follow descending seq.
WITH d AS (SELECT DISTINCT * FROM feed_records),
c AS (
    -- Merge candidates: distinct feed rows that pass the reject checks.
    SELECT d.seq, d.source, d.article_url, ch.channel_id, substring(d.title, 1, 200) AS title, d.tags,
           d.createtime, coalesce(d.power, 'all') AS power, d.author, d.content, d.img,
           d.content IS NOT NULL AND d.content <> '' AS has_content
    FROM d JOIN channels ch ON ch.source = d.source
    WHERE d.article_url IS NOT NULL AND d.article_url <> '' AND ch.channel_id > 0
      AND d.title IS NOT NULL AND NOT regexp_full_match(d.title, '[\s\pZ\x{85}\x{0B}]*')
      AND d.createtime IS NOT NULL
),
k AS (
    SELECT channel_id, title, tags, createtime, max(seq) AS first_seq,
           CASE WHEN count(DISTINCT power) = 1 THEN min(power) ELSE 'all' END AS power,
           bool_or(has_content) AS has_body
    FROM c GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY first_seq DESC) AS BIGINT) AS id, channel_id, title, tags, createtime,
       power, has_body
FROM k
