WITH arrived AS (
    SELECT file_name, count(*) AS pages, coalesce(sum(octet_length(image.bytes)), 0)::BIGINT AS actual_bytes
    FROM document_scans GROUP BY file_name
)
SELECT file_name,
       CASE WHEN expected_bytes IS NULL THEN 'unexpected' WHEN pages IS NULL THEN 'missing'
            WHEN actual_bytes = expected_bytes THEN 'ok' ELSE 'size_mismatch' END AS status,
       coalesce(pages, 0) AS n_pages, actual_bytes, expected_bytes
FROM arrived FULL JOIN shard_manifest USING (file_name)
