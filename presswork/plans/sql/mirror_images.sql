-- Assets one mirroring run stores: image URLs already seen are skipped, then one blob per key.
WITH latest AS (
    SELECT image_url, content,
           row_number() OVER (PARTITION BY image_url ORDER BY fetched_at DESC, blob_id DESC) AS rn
    FROM image_blobs b
    WHERE content IS NOT NULL AND octet_length(content) > 0 AND NOT EXISTS (SELECT 1 FROM seen_urls s WHERE s.kind = 'image' AND s.url = b.image_url)
), u AS (
    SELECT image_url, content, string_split(regexp_extract(image_url, '[^/]*$'), '=') AS parts
    FROM latest WHERE rn = 1
), k AS (
    SELECT 'weappnews/' || (CASE WHEN parts[len(parts)] <> '' THEN parts[len(parts)] WHEN len(parts) >= 2 AND parts[len(parts) - 1] <> '' THEN parts[len(parts) - 1] END) AS object_key, image_url, content FROM u
), ranked AS (
    SELECT object_key, image_url, content,
           row_number() OVER (PARTITION BY object_key ORDER BY image_url) AS r
    FROM k WHERE object_key IS NOT NULL
)
SELECT object_key, image_url, content FROM ranked WHERE r = 1
