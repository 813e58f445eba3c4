-- Fetches that cannot be parsed, with the first reason that applies.
SELECT page_id, url, http_status,
       CASE WHEN http_status <> 200 THEN 'http_error' ELSE 'empty' END AS reason
FROM crawl_pages
WHERE http_status <> 200 OR html IS NULL OR html = ''
