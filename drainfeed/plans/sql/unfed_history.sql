-- uses: history_records
SELECT workhistoryoi, h.inspectionid, if(f.inspectionid IS NULL, 'ABSENT', 'NEWER') AS reason,
       h.lastupdate_dttm AS history_updated, f.lastupdate_dttm AS feed_updated
FROM history_records h LEFT JOIN inspection_feed f ON f.inspectionid = h.inspectionid
WHERE h.inspectionid IS NOT NULL AND (f.inspectionid IS NULL OR h.lastupdate_dttm > coalesce(f.lastupdate_dttm, '-infinity'))
