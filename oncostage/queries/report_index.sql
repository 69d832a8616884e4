-- Each report's patient, date, visit and position in the patient's history.
WITH named AS (
    SELECT
        *,
        coalesce(nullif(patient_ipp, ''), nullif(top_ipp, ''), split_part(metadata_file, '_', 1)) AS written_id,
        regexp_replace(metadata_file, '\.json\.txt$', '') || '.pdf' AS pdf_file,
        coalesce(
            nullif(regexp_extract(pdf_file, '_([0-9]{8})_[0-9]+\.pdf$', 1), ''),
            regexp_extract(pdf_file, '_([0-9]{8})\.pdf$', 1)
        ) AS digits
    FROM reports
),
dated AS (
    SELECT
        metadata_file,
        nullif(trim(written_id, {{white_space}}), '') AS ipp,
        pdf_file,
        CASE
            WHEN digits[:4] BETWEEN '2000' AND '2100'
                AND digits[5:6] BETWEEN '01' AND '12'
                AND digits[7:] BETWEEN '01' AND '31' THEN digits
            ELSE coalesce(nullif(start_date, ''), nullif(create_date, ''), nullif(update_date, ''), '99999999')[:8]
        END AS date_key,
        CASE
            WHEN regexp_full_match(date_key, '[0-9]{8}') AND date_key >= '0001'
                THEN try_strptime(date_key, '%Y%m%d')::DATE
        END AS document_date,
        coalesce(nullif(visit_number, ''), nullif(numero_episode, '')) AS visit
    FROM named
)
SELECT
    *,
    if(ipp IS NULL, NULL, row_number() OVER (PARTITION BY ipp ORDER BY date_key, metadata_file))::INTEGER AS doc_seq
FROM dated
