-- Reports received per day, and how many of them have each fault.
SELECT
    received_at::DATE AS received_day,
    count(*) AS report_count,
    count(*) FILTER (NOT pdf_present) AS missing_pdf,
    count(extract_error) FILTER (pdf_present) AS unreadable,
    count(*) - count(ipp) AS without_id,
    count(*) - count(document_date) AS without_date,
    count(*) FILTER (received_at::DATE - document_date > 30) AS late
FROM reports
JOIN {{report_index}} USING (metadata_file)
GROUP BY received_day
