-- uses: ship_run, wr_change_sync
WITH messages AS (
    SELECT item_kind, outcome, message, count(*) AS items FROM ship_run GROUP BY ALL
    UNION ALL
    SELECT 'CHANGE', call_status, call_error, count(*) FROM wr_change_sync WHERE outcome_source IS NOT NULL GROUP BY ALL
)
SELECT item_kind, outcome, sum(items)::BIGINT AS item_count, sum(items) / sum(sum(items)) OVER (PARTITION BY item_kind) AS outcome_share,
       first(message ORDER BY items DESC, message) FILTER (message IS NOT NULL) AS top_message,
       coalesce(max(items) FILTER (message IS NOT NULL), 0) AS top_message_count
FROM messages GROUP BY item_kind, outcome
