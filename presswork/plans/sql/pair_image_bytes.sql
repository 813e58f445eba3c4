-- Each (article, image) pair with the bytes of its latest non-empty fetch.
WITH pairs AS (
    SELECT DISTINCT article_url, image_url FROM image_blobs
), latest AS (
    SELECT article_url, image_url, content,
           row_number() OVER (PARTITION BY article_url, image_url ORDER BY fetched_at DESC, blob_id DESC) AS rn
    FROM image_blobs
    WHERE content IS NOT NULL AND octet_length(content) > 0
)
SELECT p.article_url, p.image_url, l.content,
       CASE WHEN l.content IS NOT NULL THEN 'ok' ELSE 'empty' END AS status
FROM pairs p
LEFT JOIN latest l ON l.article_url = p.article_url AND l.image_url = p.image_url AND l.rn = 1
