-- uses: build_technical_features, point_in_time_sentiment
WITH signals AS (
    SELECT ticker, date,
           (coalesce(sign(round(sma_20 / nullif(sma_50, 0) - 1, 12)), 0)
            + coalesce(sign(round(sma_50 / nullif(sma_200, 0) - 1, 12)), 0)
            + coalesce(sign(mom_20), 0)
            + breakout_20d_high - breakdown_20d_low) / 4 AS technical_signal,
           coalesce(net_72h, 0) * n_72h / (n_72h + 2) AS sentiment_signal,
           least(0.15 / vol_20d, 1) * greatest(1 + 2 * dd_60d, 0) AS risk_signal,
           (0.6 * technical_signal + 0.4 * sentiment_signal) * risk_signal AS score
    FROM build_technical_features JOIN point_in_time_sentiment USING (ticker, date)
    WHERE adj_close > 0 AND vol_20d > 0
)
SELECT *, greatest(score, 0) / greatest(sum(greatest(score, 0)) OVER (PARTITION BY date), 1)
              AS target_weight
FROM signals
