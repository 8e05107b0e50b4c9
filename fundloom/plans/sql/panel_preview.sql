-- uses: sorted_panel_export
WITH bars AS (
    SELECT row_pos, ticker, date, adj_close, volume, count(*) OVER () AS total_rows
    FROM sorted_panel_export
)
SELECT 'head' AS side, * FROM bars WHERE row_pos <= 5
UNION ALL
SELECT 'tail' AS side, * FROM bars WHERE row_pos > total_rows - 5
