-- One row per item of each distinct request, or a single row for a request without readable items.
WITH documents AS (
    SELECT DISTINCT * EXCLUDE body, if(json_valid(body), body, NULL)::JSON AS document FROM score_requests
), listed AS (
    SELECT *, CASE WHEN document IS NULL THEN []
                   WHEN url_path <> '/score/batch' THEN [document]
                   ELSE json_extract(document, '$.applications[*]') END AS items,
           CASE WHEN document IS NULL THEN 'bad_json'
                WHEN len(items) NOT BETWEEN 1 AND 100 THEN 'bad_batch' END AS fault
    FROM documents
)
SELECT capture_id, received_at, model_version, cache_up, fault, item_no::INT AS item_no,
       items[item_no + 1] AS item
FROM listed, unnest(if(fault IS NULL, range(len(items)), [-1])) places(item_no)
