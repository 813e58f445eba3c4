-- Postings expected from archives with a body versus those stored, per (archive_id, pos).
-- A posting whose tag differs from the expected one is reported as unexpected.
WITH expected AS (
    SELECT a.id AS archive_id, CAST(g.pos - 1 AS INTEGER) AS pos, g.name, t.tag_id
    FROM cms_archives a
    CROSS JOIN LATERAL (SELECT unnest(string_split(a.tags, ',')) AS name,
                               generate_subscripts(string_split(a.tags, ','), 1) AS pos) g
    LEFT JOIN cms_tags t ON t.name = g.name
    WHERE EXISTS (SELECT 1 FROM cms_bodies b WHERE b.id = a.id)
), posted AS (
    SELECT DISTINCT p.archive_id, p.pos, p.tag_id, t.name
    FROM tag_postings p LEFT JOIN cms_tags t ON t.tag_id = p.tag_id
)
SELECT coalesce(e.archive_id, p.archive_id) AS archive_id,
       coalesce(e.pos, p.pos) AS pos,
       CASE WHEN p.archive_id IS NULL THEN e.name ELSE p.name END AS name,
       CASE WHEN p.archive_id IS NULL THEN 'missing' ELSE 'unexpected' END AS problem
FROM expected e FULL OUTER JOIN posted p ON p.archive_id = e.archive_id AND p.pos = e.pos
WHERE e.tag_id IS NULL OR p.tag_id IS NULL OR e.tag_id <> p.tag_id
