-- Per tag name with postings: the distinct stored archives it lists.
WITH named AS (
    SELECT t.name, p.archive_id
    FROM tag_postings p JOIN cms_tags t ON t.tag_id = p.tag_id
), stored AS (
    SELECT DISTINCT n.name, a.id
    FROM named n LEFT JOIN cms_archives a ON a.id = n.archive_id
)
SELECT name, count(id) AS n_articles,
       coalesce(list_sort(list(id) FILTER (WHERE id IS NOT NULL)), []::BIGINT[]) AS article_ids
FROM stored
GROUP BY name
