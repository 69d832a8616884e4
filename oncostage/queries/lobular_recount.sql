-- The yearly lobular counts of the stored patients, by their stage as stored.
WITH cases AS (
    SELECT
        ipp,
        year(cohort.date_diag_tkc)::INTEGER AS annee,
        unnest(['ALL', coalesce(nullif(trim(stored_patients.stage, {{white_space}}), ''), 'UNKNOWN')]) AS stage
    FROM stored_patients
    JOIN {{cohort_c50}} AS cohort USING (ipp)
    WHERE upper(histology_type) LIKE '%LOBULAR%'
)
SELECT annee, stage, count(DISTINCT ipp)::INTEGER AS cancer_lobulaire_count
FROM {{count_grid}}
LEFT JOIN cases USING (annee, stage)
GROUP BY annee, stage
