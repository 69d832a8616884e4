-- All reports of the invasive breast cohort.
SELECT metadata_file, ipp, pdf_present, length(text)::INTEGER AS text_length
FROM reports
JOIN {{report_index}} USING (metadata_file)
WHERE ipp IN (SELECT ipp FROM {{cohort_c50}})
