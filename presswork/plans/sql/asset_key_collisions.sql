-- Object keys reached by two or more distinct image URLs.
WITH u AS (
    SELECT DISTINCT image_url, string_split(regexp_extract(image_url, '[^/]*$'), '=') AS parts
    FROM image_blobs
), k AS (
    SELECT image_url, 'weappnews/' || (CASE WHEN parts[len(parts)] <> '' THEN parts[len(parts)] WHEN len(parts) >= 2 AND parts[len(parts) - 1] <> '' THEN parts[len(parts) - 1] END) AS object_key FROM u
)
SELECT object_key, count(*) AS n_urls, list_sort(list(image_url)) AS urls
FROM k WHERE object_key IS NOT NULL
GROUP BY object_key HAVING count(*) >= 2
