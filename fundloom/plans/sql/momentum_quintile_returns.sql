-- uses: build_technical_features
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY mom_60, ticker) AS place,
           count(*) OVER (PARTITION BY date) AS n
    FROM build_technical_features WHERE mom_60 IS NOT NULL
)
SELECT date, (5 * (place - 1) // n + 1)::INT AS quintile, count(*) AS n_tickers,
       avg(mom_60) AS mean_mom_60, avg(ret_fwd_5d) AS mean_fwd_5d
FROM ranked GROUP BY ALL
