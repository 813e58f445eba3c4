-- Object key and mirror URL of every distinct fetched image URL.
-- The key piece is the last '='-separated piece of the text after the last '/',
-- or the piece before it when the last is empty.
WITH u AS (
    SELECT DISTINCT image_url, string_split(regexp_extract(image_url, '[^/]*$'), '=') AS parts
    FROM image_blobs
), k AS (
    SELECT image_url, CASE WHEN parts[len(parts)] <> '' THEN parts[len(parts)] WHEN len(parts) >= 2 AND parts[len(parts) - 1] <> '' THEN parts[len(parts) - 1] END AS piece FROM u
)
SELECT image_url, 'weappnews/' || piece AS object_key, 'http://cdn.mirror.test/weappnews/' || piece AS mirror_url
FROM k
