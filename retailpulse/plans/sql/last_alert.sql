-- Latest alert time and largest comment count per analyst and ticker on 2021-02-26.
SELECT analyst, ticker, max(alert_datetime) AS last_alert_time, max(comment_num) AS last_comment_num
FROM alert_ledger WHERE CAST(alert_datetime AS DATE) = DATE '2021-02-26' GROUP BY ALL
