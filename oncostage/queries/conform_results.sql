-- The text rows of a results CSV, cleaned and typed.
WITH cells AS (
    SELECT
        line_no,
        nullif(
            trim(COLUMNS(* EXCLUDE (line_no, last_update)), {{white_space}}).regexp_replace('(?i)^(null|nan|nat)$', ''),
            ''
        ) AS '\0'
    FROM result_rows
),
typed AS (
    SELECT
        line_no,
        MAP {
            'true': true, '1': true, 'yes': true, 'y': true, 'oui': true,
            'false': false, '0': false, 'no': false, 'n': false, 'non': false
        }[lower(COLUMNS('(.*_detected)'))] AS '\1',
        TRY_CAST(trunc(TRY_CAST(regexp_extract(
            COLUMNS('(documents_.*|grade_sbr|sbr_.*|.*_percent|pdl1_cps_value)'),
            '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'
        ) AS DOUBLE)) AS INTEGER) AS '\1',
        CASE
            WHEN regexp_full_match(document_date, '\d{8}|\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?') AND document_date >= '0001'
                THEN try_strptime(document_date, ['%Y%m%d', '%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])::DATE
        END AS day,
        treatment_keywords[:1] = '[' AND json_valid(treatment_keywords) AS is_list,
        if(is_list, treatment_keywords, '[]') ->> '$[*]' AS listed,
        if(is_list, listed, regexp_split_to_array(treatment_keywords, '[|;,]'))
            .list_transform(lambda item: trim(item, {{white_space}}))
            .list_filter(lambda item: item <> '') AS items,
        CASE WHEN len(items) > 0 THEN array_to_string(items, ' | ') WHEN is_list THEN '' END AS keywords
    FROM cells
)
SELECT
    line_no, ipp, table_stage AS stage, tnm_raw, t, n, m, day AS document_date,
    source_pdf, status, reason, selection_reason, document_kind, tnm_context,
    typed.treatment_detected, keywords AS treatment_keywords, typed.surgery_detected, typed.chemo_detected,
    typed.radiotherapy_detected, typed.metastasis_detected, typed.documents_seen, typed.documents_with_stage,
    stage_confidence, histology_type,
    typed.grade_sbr, typed.sbr_tubule_score, typed.sbr_nuclear_score, typed.sbr_mitotic_score,
    typed.er_percent, er_intensity, er_status, typed.pr_percent, pr_intensity, pr_status,
    hormone_receptor_status_project, her2_ihc_score, her2_ish_result, her2_status, her2_qualification_project,
    typed.pdl1_cps_value, pdl1_cps_status_project, breast_anapath_sources
FROM cells
JOIN typed USING (line_no)
JOIN {{normalize_stage_labels}} USING (line_no)
WHERE lower(ipp) <> 'ipp'
