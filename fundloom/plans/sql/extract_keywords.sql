-- uses: tagged_hits
SELECT hit_id, ticker, relevant_keywords FROM tagged_hits
