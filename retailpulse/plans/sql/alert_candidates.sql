-- Holdings with at least five distinct comments on 2021-02-26, TV and RH excluded.
SELECT p.Analyst AS analyst, p.Position AS position, m.ticker, count(DISTINCT m.comment_id) AS ticker_count
FROM mentions m JOIN portfolio p ON upper(rtrim(p.SecurityID)) = m.ticker
WHERE CAST(m.created_utc AS DATE) = DATE '2021-02-26' AND upper(rtrim(m.ticker)) NOT IN ('TV', 'RH')
GROUP BY ALL HAVING count(DISTINCT m.comment_id) >= 5
