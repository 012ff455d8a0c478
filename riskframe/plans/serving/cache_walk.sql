-- Each row of a table "arrivals" with the item that opened its cache entry, one arrival at a time.
WITH RECURSIVE queue AS MATERIALIZED (
    SELECT capture_id, item_no, received_at, dense_rank() OVER (ORDER BY model_version, payload) AS entry,
           row_number() OVER (PARTITION BY model_version, payload
                              ORDER BY received_at, capture_id, item_no) AS turn,
           {'since': received_at, 'capture_id': capture_id, 'item_no': item_no} AS own
    FROM arrivals
), walk AS (
    SELECT *, own AS opener FROM queue WHERE turn = 1
    UNION ALL
    SELECT queue.*, if(queue.received_at < opener.since + INTERVAL 300 SECOND, opener, queue.own)
    FROM walk JOIN queue ON queue.entry = walk.entry AND queue.turn = walk.turn + 1
)
SELECT arrivals.*, entry, opener, opener = own AS opens FROM walk JOIN arrivals USING (capture_id, item_no)
