-- uses: clean_bars, clean_feed, upsert_price_bars
WITH versions AS (
    SELECT ticker, date, close AS adj_close, fetched_at, bar_id
    FROM clean_feed WHERE close IS NOT NULL
    UNION ALL SELECT ticker, date, adj_close, NULL, NULL FROM clean_bars
), arrivals AS (
    SELECT ticker, date AS day, min(fetched_at) AS known_at
    FROM versions WHERE fetched_at IS NOT NULL GROUP BY ALL
), known AS (
    SELECT * FROM arrivals JOIN versions USING (ticker)
    WHERE date <= day AND (fetched_at IS NULL OR fetched_at <= known_at)
    QUALIFY row_number()
        OVER (PARTITION BY ticker, day, date ORDER BY fetched_at DESC NULLS LAST, bar_id DESC) = 1
), bars AS (
    -- Each arrival's known bars form a series of their own.
    SELECT day || ticker AS ticker, date, date AS step, adj_close,
           0 AS open, 0 AS high, 0 AS low, 0 AS close, 0 AS volume
    FROM known
), prices AS ($returns_of_bars), counts AS (
    SELECT ticker, day, arrivals.known_at, count(known.date) AS n_bars,
           count(*) FILTER (known.date IS NULL OR known.adj_close IS DISTINCT FROM final.adj_close)
           AS n_revised
    FROM arrivals JOIN upsert_price_bars AS final USING (ticker)
    LEFT JOIN known USING (ticker, day, date)
    WHERE final.date <= day GROUP BY ALL
)
SELECT counts.ticker, date, known_at, n_bars, adj_close, ret_1d, mom_20, vol_20d, dd_60d,
       sma_50, sma_200, trend_50_200_up, n_revised
FROM counts JOIN ($features_of_prices) AS features
    ON features.ticker = day || counts.ticker AND date = day
