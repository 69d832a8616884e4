-- Why each registry row does or doesn't enter the invasive breast cohort.
WITH judged AS (
    SELECT
        nullif(trim(ipp_ocr, {{white_space}}), '') AS patient,
        CASE
            WHEN row_number() OVER (PARTITION BY diagnoses) > 1 THEN 'repeated_row'
            WHEN patient IS NULL THEN 'blank_id'
            WHEN upper(trim(code_cim, {{white_space}}))[:3] IS DISTINCT FROM 'C50' THEN 'other_code'
            WHEN date_prelevement IS NULL THEN 'no_date'
            WHEN year(date_prelevement) < 2015 THEN 'before_start'
            WHEN diagnostic_id IN (SELECT diagnostic_id FROM {{cohort_c50}}) THEN 'selected'
            ELSE 'later_diagnosis'
        END AS outcome
    FROM diagnoses
)
SELECT outcome, count(*) AS row_count, count(DISTINCT patient) AS patient_count
FROM judged
GROUP BY outcome
