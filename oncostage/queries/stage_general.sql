-- Each stored patient's stage by the general table.
SELECT
    ipp,
    CASE
        WHEN spread[:2] = 'm1' THEN 'Stage IV'
        WHEN nodes = 'n1mi' AND size IN ('t2', 't4') THEN NULL
        ELSE 'Stage '
            || CASE
                WHEN nodes NOT IN ('n0', 'nx') THEN with_nodes
                ELSE MAP {'tis': 'I', 't1': 'I', 't2': 'IIA', 't3': 'IIB', 't4': 'IIIB'}[size]
            END
            || CASE WHEN spread = 'm0' THEN '' WHEN spread IN ('mx', '') THEN ' (Mx)' END
    END AS stage
FROM {{stage_categories}}
