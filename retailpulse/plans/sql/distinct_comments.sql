-- Whole-row dedup of landed comments with copy counts.
SELECT name, id, parent_id, body, author, likes, ups, downs, score, created_utc, permalink, link_title,
       count(*) AS n
FROM raw_comments GROUP BY ALL
