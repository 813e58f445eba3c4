-- The published tag table: ids joined with ',' in (write_seq, pos) order.
SELECT t.tag_id, t.name,
       string_agg(CAST(p.archive_id AS VARCHAR), ',' ORDER BY p.write_seq, p.pos) AS archives,
       count(*) AS nums
FROM cms_tags t JOIN tag_postings p ON p.tag_id = t.tag_id
GROUP BY t.tag_id, t.name
