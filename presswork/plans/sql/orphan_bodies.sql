-- Stored bodies whose archive row is missing, with their length in characters.
SELECT b.id, CAST(length(b.content) AS BIGINT) AS n_chars
FROM cms_bodies b
WHERE NOT EXISTS (SELECT 1 FROM cms_archives a WHERE a.id = b.id)
