-- Each stored patient's stage by the melanoma table.
SELECT
    ipp,
    CASE
        WHEN spread[:2] = 'm1' THEN 'Stage IV'
        WHEN spread IN ('mx', '') OR nodes IN ('nx', '') THEN NULL
        WHEN tumour = 'tis' THEN 'Stage 0'
        WHEN tumour IN ('t1', 't1a') THEN if(nodes = 'n0', 'Stage IA', 'Stage IIIA')
        WHEN tumour IN ('t1b', 't2', 't2a') THEN if(nodes = 'n0', 'Stage IB', 'Stage IIIA')
        WHEN tumour IN ('t2b', 't3', 't3a') THEN if(nodes = 'n0', 'Stage IIA', 'Stage IIIB')
        WHEN tumour IN ('t3b', 't4', 't4a') THEN if(nodes = 'n0', 'Stage IIB', 'Stage IIIB')
        WHEN tumour = 't4b' AND nodes IN ('n3', 'n3a', 'n3b', 'n3c') THEN 'Stage IIIC'
        WHEN tumour = 't4b' THEN if(nodes = 'n0', 'Stage IIC', 'Stage IIIB')
        ELSE general.stage
    END AS stage
FROM {{stage_categories}}
JOIN {{stage_general}} AS general USING (ipp)
