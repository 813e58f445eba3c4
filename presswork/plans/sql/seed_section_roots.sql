-- Each seed joined to the snapshot of its start URL.
WITH ranked AS (
    SELECT url, page_id,
           row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM crawl_pages
    WHERE http_status = 200 AND html IS NOT NULL AND html <> ''
)
SELECT s.section_no, s.source, s.block_type, s.start_url, r.page_id
FROM crawl_sections s JOIN ranked r ON r.url = s.start_url AND r.rn = 1
