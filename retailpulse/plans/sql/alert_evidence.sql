-- The ten strongest comments per ticker on 2021-02-26.
SELECT * FROM (
  SELECT ticker,
         CAST(row_number() OVER (PARTITION BY ticker ORDER BY submission_ups DESC NULLS LAST,
              created_utc DESC NULLS LAST, comment_id ASC NULLS LAST, comment_ups DESC NULLS LAST) AS INTEGER) AS rank,
         created_utc, comment_author, substr(comment_body, 1, 100) AS comment_body, comment_ups,
         submission_ups, submission_permalink
  FROM mentions WHERE CAST(created_utc AS DATE) = DATE '2021-02-26')
WHERE rank <= 10
