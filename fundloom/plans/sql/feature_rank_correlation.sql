-- uses: build_technical_features
WITH pairs AS (
    SELECT date, feature, round(value, 9) AS x, round(ret_fwd_5d, 9) AS y
    FROM (
        UNPIVOT build_technical_features
        ON mom_5, mom_20, mom_60, vol_20d, dd_60d, vol_z_20, dist_to_20d_high
        INTO NAME feature VALUE value
    )
    WHERE ret_fwd_5d IS NOT NULL
), ranks AS (
    SELECT date, feature,
           rank() OVER (PARTITION BY date, feature ORDER BY x)
               + (count(*) OVER (PARTITION BY date, feature, x) - 1) / 2 AS x_rank,
           rank() OVER (PARTITION BY date, feature ORDER BY y)
               + (count(*) OVER (PARTITION BY date, feature, y) - 1) / 2 AS y_rank
    FROM pairs
)
SELECT date, feature, count(*) AS n_tickers,
       CASE WHEN min(x_rank) = max(x_rank) OR min(y_rank) = max(y_rank) THEN NULL
            WHEN abs(corr(x_rank, y_rank)) <= 1e-12 THEN 0
            ELSE corr(x_rank, y_rank) END AS rank_corr
FROM ranks GROUP BY date, feature HAVING count(*) >= 3
