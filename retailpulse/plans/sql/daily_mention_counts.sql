-- Distinct comments and non-null authors per day and stored ticker.
SELECT CAST(created_utc AS DATE) AS day, ticker, count(DISTINCT comment_id) AS post_count,
       count(DISTINCT comment_author) AS author_count
FROM mentions GROUP BY ALL
