-- uses: build_technical_features
WITH days AS (
    SELECT date, count(*) AS n_priced,
           count(*) FILTER (ret_1d > 0) AS n_up, count(*) FILTER (ret_1d < 0) AS n_down,
           sum(trend_50_200_up)::BIGINT AS n_trending,
           sum(breakout_20d_high)::BIGINT AS n_breakouts,
           sum(breakdown_20d_low)::BIGINT AS n_breakdowns,
           coalesce(sum(dollar_vol), 0) AS dollar_vol
    FROM build_technical_features WHERE adj_close IS NOT NULL GROUP BY date
)
SELECT *, (sum(n_up - n_down) OVER (ORDER BY date))::BIGINT AS advance_decline FROM days
