-- Fetch counts, failures, time span and distinct usable versions per URL.
SELECT url,
       count(*) AS n_fetches,
       count(*) FILTER (WHERE http_status = 200 AND html IS NOT NULL AND html <> '') AS n_usable,
       count(*) FILTER (WHERE NOT (http_status = 200 AND html IS NOT NULL AND html <> '')) AS n_failed,
       min(fetched_at) AS first_fetch,
       max(fetched_at) AS last_fetch,
       count(DISTINCT html) FILTER (WHERE http_status = 200 AND html IS NOT NULL AND html <> '') AS n_versions
FROM crawl_pages
GROUP BY url
