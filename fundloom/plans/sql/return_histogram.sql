-- uses: return_features
WITH ranges AS (
    SELECT ticker,
           min(ret_1d) - if(min(ret_1d) = max(ret_1d), 0.5, 0) AS lo,
           max(ret_1d) + if(min(ret_1d) = max(ret_1d), 0.5, 0) AS hi
    FROM return_features WHERE ret_1d IS NOT NULL GROUP BY ticker
), binned AS (
    SELECT ticker, ret_1d, least(floor((ret_1d - lo) / (hi - lo) * 50), 49)::INT AS bin
    FROM return_features JOIN ranges USING (ticker) WHERE ret_1d IS NOT NULL
)
SELECT ticker, bin,
       lo + bin * (hi - lo) / 50 AS bin_low, lo + (bin + 1) * (hi - lo) / 50 AS bin_high,
       count(ret_1d) AS n_returns
FROM (SELECT *, unnest(range(50))::INT AS bin FROM ranges) LEFT JOIN binned USING (ticker, bin)
GROUP BY ticker, bin, lo, hi
