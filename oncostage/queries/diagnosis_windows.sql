-- Each report's distance from the diagnosis, and the day windows that it falls in.
SELECT
    metadata_file, ipp, organ, diagnosis_date, document_date,
    (document_date - diagnosis_date)::INTEGER AS day_offset,
    coalesce(day_offset BETWEEN 0 AND 90, diagnosis_date IS NULL) AS in_0_90,
    coalesce(abs(day_offset) <= 62, diagnosis_date IS NULL) AS in_62,
    coalesce(abs(day_offset) <= 90, true) AS in_90
FROM {{report_index}}
LEFT JOIN {{cohort_list}} USING (ipp)
