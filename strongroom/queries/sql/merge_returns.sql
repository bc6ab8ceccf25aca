SELECT * FROM upserted_returns
