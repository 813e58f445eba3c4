-- Per feed source: records, channel and what is wrong with it.
SELECT f.source, count(*) AS n_records, any_value(c.channel_id) AS channel_id,
       CASE WHEN any_value(c.channel_id) IS NULL THEN 'missing'
            WHEN any_value(c.channel_id) <= 0 THEN 'zero' END AS problem
FROM feed_records f LEFT JOIN channels c ON c.source = f.source
GROUP BY f.source
