-- Each patient's first invasive or in-situ breast diagnosis from 2020 to 2025.
SELECT
    trim(ipp_ocr, {{white_space}}) AS ipp,
    'SEIN' AS organe,
    trim(d.code_cim, {{white_space}}) AS code_cim,
    date_prelevement::DATE AS date_diag_tkc,
    NULL::DATE AS date_diag_dcc,
    diagnostic_id, libelle_cim, code_morphologique, tnm_code, cancer_type, cancer_site,
    d.stage_date::DATE AS stage_date
FROM diagnoses AS d
WHERE ipp <> ''
    AND upper(trim(d.code_cim, {{white_space}}))[:3] IN ('C50', 'D05')
    AND date_diag_tkc BETWEEN DATE '2020-01-01' AND DATE '2025-12-31'
QUALIFY row_number() OVER (
    PARTITION BY ipp
    ORDER BY date_prelevement, d.stage_date NULLS LAST, date_diagnostic_created_at NULLS LAST, diagnostic_id
) = 1
