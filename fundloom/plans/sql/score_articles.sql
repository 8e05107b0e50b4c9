-- uses: scored_hits
SELECT hit_id, ticker, link, date,
       finbert_positive, finbert_negative, finbert_neutral, finbert_label
FROM scored_hits
