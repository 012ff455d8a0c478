SELECT other.model_version, count(*) FILTER (other.decision) AS n_flagged,
       count(*) FILTER (other.decision > served.decision) AS n_newly_flagged,
       count(*) FILTER (other.decision < served.decision) AS n_cleared,
       avg(abs(other.probability - served.probability)) AS mean_abs_change
FROM {{application_scores}} other JOIN {{score_applications}} served USING (sk_id_curr)
GROUP BY other.model_version
