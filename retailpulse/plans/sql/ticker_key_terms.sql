-- The 20 words that most set each ticker's comments apart from those on other tickers.
WITH words AS (
  SELECT DISTINCT ticker, comment_id, lower(unnest(regexp_extract_all(comment_body, '\p{L}+'))) AS word FROM mentions
), counts AS (
  SELECT ticker, word, count(*) AS comment_count FROM words GROUP BY ALL
), scored AS (
  SELECT *, count(*) OVER (PARTITION BY word) AS ticker_count,
         round(comment_count * ln((SELECT count(DISTINCT ticker) FROM mentions) / count(*) OVER (PARTITION BY word)), 6) AS score
  FROM counts
)
SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY score DESC, word) AS term_rank, word, comment_count, ticker_count, score
FROM scored WHERE score > 0 QUALIFY term_rank <= 20
