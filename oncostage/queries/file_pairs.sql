-- Which sidecars and PDFs have their sibling.
WITH sidecars AS (
    SELECT regexp_replace(file_path, '\.json\.txt$', '') AS stem, modified_at AS sidecar_at
    FROM sidecar_files
    WHERE regexp_full_match(file_path, '[^/]*\.json\.txt')
),
pdfs AS (
    SELECT regexp_replace(file_path, '\.pdf$', '') AS stem, modified_at AS pdf_at
    FROM pdf_files
    WHERE regexp_full_match(file_path, '[^/]*\.pdf')
)
SELECT
    stem,
    CASE
        WHEN pdf_at IS NULL THEN 'missing_pdf'
        WHEN sidecar_at IS NULL THEN 'orphan_pdf'
        ELSE 'paired'
    END AS pair_state,
    sidecar_at,
    pdf_at
FROM sidecars
FULL JOIN pdfs USING (stem)
