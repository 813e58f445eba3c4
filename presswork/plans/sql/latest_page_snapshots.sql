-- Latest usable fetch per URL, with the count of every fetch of that URL.
WITH counted AS (
    SELECT url, count(*) AS n_fetches FROM crawl_pages GROUP BY url
), ranked AS (
    SELECT url, page_id, final_url, fetched_at,
           row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM crawl_pages
    WHERE http_status = 200 AND html IS NOT NULL AND html <> ''
)
SELECT r.url, r.page_id, r.final_url, r.fetched_at, c.n_fetches
FROM ranked r JOIN counted c USING (url)
WHERE r.rn = 1
