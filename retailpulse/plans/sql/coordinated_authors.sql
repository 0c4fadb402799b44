-- Pairs of authors who named one ticker within an hour of each other on at least two ticker-days.
WITH m AS (SELECT DISTINCT comment_author AS author, ticker, created_utc AS at, created_utc::DATE AS day FROM mentions
           WHERE comment_author IS NOT NULL AND comment_author <> '[deleted]'),
days AS (SELECT author, count(DISTINCT (ticker, day)) AS n FROM m GROUP BY author),
met AS (SELECT DISTINCT a.author AS author_a, b.author AS author_b, a.ticker, a.day
        FROM m a JOIN m b ON a.ticker = b.ticker AND a.day = b.day AND a.author < b.author
         AND b.at BETWEEN a.at - INTERVAL 60 MINUTE AND a.at + INTERVAL 60 MINUTE),
pairs AS (SELECT author_a, author_b, count(*) AS together_count, count(DISTINCT ticker) AS ticker_count,
                 min(day) AS first_day, max(day) AS last_day
          FROM met GROUP BY ALL HAVING count(*) >= 2)
SELECT p.*, a.n AS days_a, b.n AS days_b, together_count::DOUBLE / (a.n + b.n - together_count) AS overlap
FROM pairs p JOIN days a ON a.author = author_a JOIN days b ON b.author = author_b
