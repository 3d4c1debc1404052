-- uses: ship_run
SELECT * FROM ship_run
