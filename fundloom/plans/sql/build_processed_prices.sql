-- uses: wide_prices_to_long
WITH bars AS (
    SELECT *, date AS step FROM wide_prices_to_long
    WHERE ticker NOT IN (
        SELECT ticker FROM wide_prices_to_long GROUP BY ticker, date HAVING count(*) > 1
    )
)
SELECT * FROM ($returns_of_bars)
