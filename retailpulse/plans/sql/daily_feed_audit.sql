-- One row per calendar day: what each feed delivered, and the feeds that delivered nothing.
WITH days AS (SELECT unnest(generate_series(DATE '2020-09-01', DATE '2021-02-28', INTERVAL 1 DAY))::DATE AS day),
c AS (SELECT make_timestamp((created_utc * 1000000)::BIGINT) - INTERVAL 8 HOUR AS t, id FROM raw_comments),
rc AS (SELECT t::DATE AS day, count(DISTINCT id) AS comment_count, count(DISTINCT hour(t)) AS hours FROM c GROUP BY 1),
th AS (SELECT (make_timestamp((fetched_utc * 1000000)::BIGINT) - INTERVAL 8 HOUR)::DATE AS day, count(DISTINCT name) AS thread_count
       FROM threads GROUP BY 1),
me AS (SELECT created_utc::DATE AS day, count(DISTINCT (comment_id, ticker)) AS mention_count FROM mentions GROUP BY 1),
md AS (SELECT TRY_CAST(substr(stock_match_date, 1, 10) AS DATE) AS day,
              sum(CASE WHEN regexp_matches(post_count, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(post_count) AS BIGINT) END) AS stored_posts
       FROM mentions_daily GROUP BY 1),
o AS (SELECT process_datetime::DATE AS day, count(DISTINCT process_datetime) AS capture_count FROM order_flow GROUP BY 1)
SELECT days.day, coalesce(comment_count, 0) AS comment_count, 24 - coalesce(hours, 0) AS silent_hours,
       coalesce(thread_count, 0) AS thread_count, coalesce(mention_count, 0) AS mention_count,
       coalesce(stored_posts, 0) AS stored_posts, coalesce(capture_count, 0) AS capture_count,
       list_filter([CASE WHEN me.day IS NULL THEN 'mentions' END, CASE WHEN md.day IS NULL THEN 'mentions_daily' END,
                    CASE WHEN o.day IS NULL THEN 'order_flow' END, CASE WHEN rc.day IS NULL THEN 'raw_comments' END,
                    CASE WHEN th.day IS NULL THEN 'threads' END], lambda x: x IS NOT NULL) AS missing
FROM days LEFT JOIN rc USING (day) LEFT JOIN th ON th.day = days.day LEFT JOIN me ON me.day = days.day
LEFT JOIN md ON md.day = days.day LEFT JOIN o ON o.day = days.day
