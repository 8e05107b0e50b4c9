-- uses: clean_bars
WITH bars AS (SELECT *, date AS step FROM clean_bars)
SELECT * FROM ($returns_of_bars)
