-- Stored archives that have no body row yet.
SELECT a.id, a.channel_id, a.title, a.tags, a.createtime
FROM cms_archives a
WHERE NOT EXISTS (SELECT 1 FROM cms_bodies b WHERE b.id = a.id)
