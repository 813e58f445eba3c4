-- Ids of new archives: after the highest stored id, in seq order of their creating candidate.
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
s AS (
    -- Stored natural keys: the lowest id holding each, with its power and whether it has a body.
    SELECT a.channel_id, a.title, a.tags, a.createtime, min(a.id) AS id, arg_min(a.power, a.id) AS power
    FROM cms_archives a GROUP BY ALL
), s2 AS (
    SELECT s.channel_id, s.title, s.tags, s.createtime, s.id, s.power,
           EXISTS (SELECT 1 FROM cms_bodies b WHERE b.id = s.id) AS has_body
    FROM s
),
ck AS (
    -- Candidate keys with their creating candidate.
    SELECT channel_id, title, tags, createtime, min(seq) AS first_seq, arg_min(article_url, seq) AS first_url
    FROM c GROUP BY ALL
), nk AS (
    -- New keys numbered after the highest stored id in order of their creating candidate.
    SELECT ck.*, (SELECT coalesce(max(id), 0) FROM cms_archives) + row_number() OVER (ORDER BY ck.first_seq) AS id
    FROM ck
    WHERE NOT EXISTS (SELECT 1 FROM s2 WHERE s2.channel_id = ck.channel_id AND s2.title = ck.title
                      AND s2.tags = ck.tags AND s2.createtime = ck.createtime)
), kid AS (
    -- Every touched key with its id, stored power and whether a body is stored.
    SELECT ck.channel_id, ck.title, ck.tags, ck.createtime, coalesce(s2.id, nk.id) AS id,
           s2.id IS NOT NULL AS stored, s2.power AS old_power, coalesce(s2.has_body, false) AS stored_body
    FROM ck
    LEFT JOIN s2 USING (channel_id, title, tags, createtime)
    LEFT JOIN nk USING (channel_id, title, tags, createtime)
)
SELECT first_seq AS seq, CAST(id AS BIGINT) AS id FROM nk
