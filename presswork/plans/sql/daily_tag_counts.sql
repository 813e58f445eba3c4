-- Distinct archives per untrimmed tag piece and local (UTC+8) calendar day.
WITH pieces AS (
    SELECT id, unnest(string_split(tags, ',')) AS tag,
           CAST(timezone('Asia/Shanghai', to_timestamp(createtime)) AS DATE) AS day
    FROM cms_archives
)
SELECT tag, day, count(DISTINCT id) AS n_archives
FROM pieces
GROUP BY tag, day
