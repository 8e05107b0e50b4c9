-- uses: clean_bars
WITH bars AS (
    SELECT *,
           last_value(if(close > 0, close, NULL) IGNORE NULLS)
               OVER (series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier,
           list(adj_close) OVER (series ROWS 4 PRECEDING) AS recent
    FROM clean_bars
    WINDOW series AS (PARTITION BY ticker ORDER BY date)
), reasons AS (
    SELECT *, unnest([
        if(open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 OR adj_close <= 0,
           'non_positive', NULL),
        if(low > high OR open > high OR close > high OR open < low OR close < low,
           'out_of_range', NULL),
        if(close > 0 AND (close > 2 * earlier OR earlier > 2 * close), 'jump', NULL),
        if(len([price FOR price IN recent IF price = adj_close]) = 5, 'frozen', NULL)
    ]) AS reason
    FROM bars
)
SELECT ticker, date, reason, close, adj_close FROM reasons WHERE reason IS NOT NULL
