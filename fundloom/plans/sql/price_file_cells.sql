-- uses: price_file_lines
WITH cells AS (
    SELECT file_id, line_no, date, is_data,
           generate_subscripts(cells, 1) AS column_no, unnest(cells) AS cell
    FROM price_file_lines
)
SELECT cells.*, replace(lower(fields.cell), ' ', '_') AS field, tickers.cell AS ticker
FROM cells
JOIN cells AS fields USING (file_id, column_no)
JOIN cells AS tickers USING (file_id, column_no)
WHERE column_no > 1 AND fields.line_no = 1 AND tickers.line_no = 2
