WITH texts AS (
    SELECT corpus_id, release_no, split, coalesce(clean_text, '') AS text, count(*) AS n,
           count(*) - count(label) AS n_unlabelled,
           count(*) OVER (PARTITION BY corpus_id, release_no, coalesce(clean_text, '')) > 1 AS shared
    FROM published_texts
    GROUP BY 1, 2, 3, 4
), found AS (
    SELECT corpus_id, release_no, split, sum(n) AS n_texts, sum(n_unlabelled) AS n_unlabelled,
           sum(n) FILTER (text = '') AS n_blank, sum(n - 1) AS n_repeated, count_if(shared) AS n_shared,
           bit_xor(('0x' || md5(text)[:15])::BIGINT) AS fingerprint
    FROM texts
    GROUP BY ALL
), recorded AS (
    SELECT * FROM found QUALIFY release_no = min(release_no) OVER (PARTITION BY corpus_id)
), listed AS (
    SELECT corpus_id, release_no, split, count(DISTINCT label) AS n_labels
    FROM (
        SELECT corpus_id, release_no, split, label FROM published_texts
        UNION ALL
        SELECT corpus_id, found.release_no, recorded.split, NULL FROM found JOIN recorded USING (corpus_id)
    )
    GROUP BY ALL
), audited AS (
    SELECT l.corpus_id, l.release_no, l.split, coalesce(f.n_texts, 0)::BIGINT AS n_texts, l.n_labels,
           coalesce(f.n_unlabelled, 0)::BIGINT AS n_unlabelled, coalesce(f.n_blank, 0)::BIGINT AS n_blank,
           coalesce(f.n_repeated, 0)::BIGINT AS n_repeated, coalesce(f.n_shared, 0)::BIGINT AS n_shared,
           coalesce(f.fingerprint, 0) AS fingerprint, f.fingerprint IS DISTINCT FROM r.fingerprint AS drifted
    FROM listed l
    LEFT JOIN found f
        ON f.corpus_id = l.corpus_id AND f.release_no = l.release_no AND f.split IS NOT DISTINCT FROM l.split
    LEFT JOIN recorded r ON r.corpus_id = l.corpus_id AND r.split IS NOT DISTINCT FROM l.split
)
SELECT *, n_unlabelled + n_blank + n_repeated + n_shared = 0 AND NOT drifted AS passed FROM audited
