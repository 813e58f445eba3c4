-- Natural keys held by more than one stored archive.
SELECT channel_id, title, tags, createtime, list_sort(list(id)) AS ids, count(*) AS n
FROM cms_archives
GROUP BY channel_id, title, tags, createtime
HAVING count(*) >= 2
