-- Pairs of tickers in one comment, with the ratio of shared comments to what chance would give.
WITH m AS (SELECT DISTINCT comment_id, ticker FROM mentions),
c AS (SELECT ticker, count(*) AS n FROM m GROUP BY ticker),
p AS (SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS together_count
      FROM m a JOIN m b ON a.comment_id = b.comment_id AND a.ticker < b.ticker GROUP BY 1, 2)
SELECT ticker_a, ticker_b, together_count, ca.n AS count_a, cb.n AS count_b,
       together_count::DOUBLE * (SELECT count(DISTINCT comment_id) FROM m) / (ca.n::DOUBLE * cb.n) AS lift
FROM p JOIN c ca ON ca.ticker = ticker_a JOIN c cb ON cb.ticker = ticker_b
