-- uses: ticker_comentions, return_features
WITH days AS (
    SELECT ticker_a, ticker_b, a.log_ret_1d AS x, b.log_ret_1d AS y
    FROM ticker_comentions
    JOIN return_features AS a ON a.ticker = ticker_a
    JOIN return_features AS b ON b.ticker = ticker_b AND b.date = a.date
    WHERE x IS NOT NULL AND y IS NOT NULL
)
SELECT ticker_a, ticker_b, n_shared, count(x) AS n_days,
       CASE WHEN n_days >= 20 AND min(x) < max(x) AND min(y) < max(y)
            THEN corr(x, y) END AS correlation
FROM ticker_comentions LEFT JOIN days USING (ticker_a, ticker_b)
GROUP BY ticker_a, ticker_b, n_shared
