-- uses: wr_change_sync
SELECT * FROM wr_change_sync
