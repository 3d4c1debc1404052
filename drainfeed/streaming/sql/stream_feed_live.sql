-- uses: feed_upsert
SELECT * FROM feed_upsert
