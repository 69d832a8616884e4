-- Each stored patient's stage by the breast table.
SELECT
    ipp,
    'Stage ' || CASE
        WHEN spread[:2] = 'm1' THEN 'IV'
        WHEN spread IN ('mx', '') THEN NULL
        WHEN nodes = 'n0' THEN MAP {'tis': '0', 't1': 'IA', 't2': 'IIA', 't3': 'IIB', 't4': 'IIIB'}[size]
        ELSE with_nodes
    END AS stage
FROM {{stage_categories}}
