-- uses: build_technical_features
SELECT ticker, flag, flag_value, count(*) AS n_rows, avg(ret_fwd_1d) AS mean_fwd_1d,
       avg(ret_fwd_5d) AS mean_fwd_5d, avg((ret_fwd_5d > 0)::INT) AS share_up
FROM (
    UNPIVOT build_technical_features
    ON trend_20_50_up, trend_50_200_up, breakout_20d_high, breakdown_20d_low
    INTO NAME flag VALUE flag_value
)
WHERE ret_fwd_1d IS NOT NULL AND ret_fwd_5d IS NOT NULL
GROUP BY ALL
