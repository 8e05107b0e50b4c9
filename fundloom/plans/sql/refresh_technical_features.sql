-- uses: upsert_price_bars
WITH bars AS (SELECT *, date AS step FROM upsert_price_bars),
     prices AS ($returns_of_bars)
SELECT * FROM ($features_of_prices)
