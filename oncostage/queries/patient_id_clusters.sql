-- The ids that each id reaches through reports that carry two of them.
WITH RECURSIVE written AS (
    SELECT
        metadata_file,
        trim(unnest([patient_ipp, top_ipp, split_part(metadata_file, '_', 1)]), {{white_space}}) AS ipp
    FROM reports
),
links AS (
    SELECT DISTINCT a.ipp, b.ipp AS other
    FROM written AS a
    JOIN written AS b USING (metadata_file)
    WHERE a.ipp <> '' AND b.ipp <> ''
),
reached AS (
    SELECT ipp, other FROM links
    UNION
    SELECT reached.ipp, links.other FROM reached JOIN links ON reached.other = links.ipp
)
SELECT ipp, min(other) AS cluster_ipp, count(*) AS cluster_size
FROM reached
GROUP BY ipp
