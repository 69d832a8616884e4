-- Stored patients by diagnosis year, lobular histology and receptor subtype.
WITH typed AS (
    SELECT
        coalesce(year(date_diag_tkc), year(date_diag_dcc), 0)::INTEGER AS annee,
        coalesce(upper(histology_type) LIKE '%LOBULAR%', false) AS lobular,
        upper(trim(hormone_receptor_status_project, {{white_space}})) AS hormone,
        upper(trim(her2_status, {{white_space}})) AS her2,
        CASE
            WHEN hormone = 'POSITIVE' AND her2 = 'POSITIVE' THEN 'hr_pos_her2_pos'
            WHEN hormone = 'POSITIVE' AND her2 = 'NEGATIVE' THEN 'hr_pos_her2_neg'
            WHEN hormone = 'NEGATIVE' AND her2 = 'POSITIVE' THEN 'hr_neg_her2_pos'
            WHEN hormone = 'NEGATIVE' AND her2 = 'NEGATIVE' THEN 'triple_negative'
            ELSE 'unknown'
        END AS subtype
    FROM stored_patients
)
SELECT
    annee, lobular, subtype,
    count(*) AS patients,
    count(*) / sum(count(*)) OVER (PARTITION BY annee, lobular) AS share
FROM typed
GROUP BY annee, lobular, subtype
