-- uses: return_features
WITH pairs AS (
    SELECT fund.ticker, fund.date,
           if(fund.log_ret_1d IS NULL, NULL, market.log_ret_1d) AS x,
           if(market.log_ret_1d IS NULL, NULL, fund.log_ret_1d) AS y
    FROM return_features AS fund
    LEFT JOIN (SELECT * FROM return_features WHERE ticker = 'ZORVA') AS market USING (date)
), frames AS (
    SELECT ticker, date, count(x) OVER w AS n_pairs,
           n_pairs >= 20 AND min(x) OVER w < max(x) OVER w AS defined,
           min(y) OVER w = max(y) OVER w AS flat,
           regr_slope(y, x) OVER w AS slope, corr(x, y) OVER w AS pearson
    FROM pairs
    WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS 59 PRECEDING)
)
SELECT ticker, date, n_pairs,
       CASE WHEN defined THEN if(flat, 0, slope) END AS beta,
       CASE WHEN defined AND NOT flat THEN pearson END AS correlation
FROM frames
