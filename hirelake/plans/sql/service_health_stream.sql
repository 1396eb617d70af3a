-- uses: extract_service_health
-- The streamed health table after every row has arrived equals the batch extract over all days.
SELECT * FROM extract_service_health
