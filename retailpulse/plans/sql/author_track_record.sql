-- Early calls of tickers by author, the broker listings that followed, and what all authors' hit rates would give.
WITH listed AS (SELECT DISTINCT upper(rtrim(symbol)) AS ticker, process_datetime::DATE AS d FROM order_flow
                WHERE symbol IS NOT NULL AND process_datetime IS NOT NULL),
named AS (SELECT DISTINCT comment_author AS author, upper(rtrim(ticker)) AS ticker, created_utc::DATE AS d FROM mentions
          WHERE comment_author IS NOT NULL AND comment_author <> '[deleted]' AND ticker IS NOT NULL),
calls AS (SELECT n.*, (SELECT min(l.d) FROM listed l WHERE l.ticker = n.ticker AND l.d > n.d AND l.d <= n.d + 7) AS next_listing
          FROM named n
          WHERE n.d <= (SELECT max(d) FROM listed) - 7
            AND NOT EXISTS (SELECT 1 FROM listed l WHERE l.ticker = n.ticker AND l.d BETWEEN n.d - 7 AND n.d)),
rates AS (SELECT ticker, count(next_listing)::DOUBLE / count(*) AS rate FROM calls GROUP BY ticker)
SELECT author, count(*) AS calls, count(next_listing) AS hits, count(next_listing)::DOUBLE / count(*) AS hit_rate,
       sum(rate) AS expected_hits, avg(next_listing - d) AS avg_lead_days
FROM calls JOIN rates USING (ticker) GROUP BY author
