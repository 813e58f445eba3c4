-- Snapshots whose final URL differs from the requested URL.
WITH ranked AS (
    SELECT url, page_id, final_url,
           row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM crawl_pages
    WHERE http_status = 200 AND html IS NOT NULL AND html <> ''
)
SELECT url, final_url, page_id FROM ranked WHERE rn = 1 AND final_url <> url
