-- Each listed patient's last record.
WITH records AS (
    SELECT
        record_no,
        nullif(trim(COLUMNS('^(ipp|organe|code_cim|date_diag_tkc|date_diag_dcc)$'), {{white_space}}), '') AS '\1'
    FROM cohort_records
)
SELECT
    ipp, record_no, upper(organe) AS organ, code_cim,
    try_strptime(
        list_filter(
            [replace(date_diag_tkc[:10], '-', ''), replace(date_diag_dcc[:10], '-', '')],
            lambda digits: regexp_full_match(digits, '[0-9]{8}')
        )[1].regexp_replace('^0000', 'none'),
        '%Y%m%d'
    )::DATE AS diagnosis_date
FROM records
WHERE ipp IS NOT NULL
QUALIFY record_no = max(record_no) OVER (PARTITION BY ipp)
