-- Every year and label of the count table.
SELECT
    range::INTEGER AS annee,
    unnest(
        ['ALL', 'UNKNOWN']
        || string_split('0 I IA IB IC II IIA IIB IIC III IIIA IIIB IIIC IV', ' ')
            .list_transform(lambda numeral: 'Stage ' || numeral)
    ) AS stage
FROM range(2015, 2026)
