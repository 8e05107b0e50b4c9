-- uses: price_file_cells, validate_price_files
WITH cells AS (
    SELECT *,
           CASE WHEN isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END AS value,
           bool_or(field = 'adj_close') OVER (PARTITION BY file_id) AS has_adj_close
    FROM price_file_cells JOIN validate_price_files USING (file_id)
    WHERE status = 'ok' AND is_data
)
SELECT file_id, date, ticker,
       max(value) FILTER (field = 'open') AS open,
       max(value) FILTER (field = 'high') AS high,
       max(value) FILTER (field = 'low') AS low,
       max(value) FILTER (field = 'close') AS close,
       max(value) FILTER (field = if(has_adj_close, 'adj_close', 'close')) AS adj_close,
       max(value) FILTER (field = 'volume') AS volume
FROM cells
GROUP BY file_id, line_no, date, ticker
