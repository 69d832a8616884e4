-- Each stored patient's categories in plain form, and the groups that the stage tables use.
SELECT
    ipp,
    coalesce(t, '').lower().replace(' ', '').regexp_replace('^[^t]*t', 't') AS tumour,
    coalesce(n, '').lower().replace(' ', '').regexp_replace('^[^n]*n', 'n') AS nodes,
    coalesce(m, '').lower().replace(' ', '').regexp_replace('^[^m]*m', 'm') AS spread,
    CASE WHEN tumour IN ('tis', 't0') THEN tumour WHEN tumour[:2] BETWEEN 't1' AND 't4' THEN tumour[:2] END AS size,
    CASE
        WHEN nodes[:2] = 'n3' THEN 'IIIC'
        WHEN nodes[:2] NOT IN ('n1', 'n2') OR size IS NULL OR size = 'tis' THEN NULL
        WHEN size = 't4' THEN 'IIIB'
        WHEN size = 't3' OR nodes[:2] = 'n2' THEN 'IIIA'
        WHEN size = 't2' THEN 'IIB'
        ELSE 'IIA'
    END AS with_nodes
FROM stored_patients
