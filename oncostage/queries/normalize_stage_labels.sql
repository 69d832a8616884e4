-- Each result row's free-form stage as one of the fourteen standard labels.
WITH stripped AS (
    SELECT
        line_no,
        split_part(stage, '(', 1).trim({{white_space}}).upper()
            .regexp_replace('^(STADE|STAGE)', '').replace('AJCC', '').trim({{white_space}}) AS rest,
        coalesce(MAP {'1': 'I', '2': 'II', '3': 'III', '4': 'IV'}[rest], rest) AS numeral
    FROM result_rows
)
SELECT
    line_no,
    CASE WHEN regexp_full_match(numeral, '0|IV|I{1,3}[ABC]?') THEN 'Stage ' || numeral END AS table_stage,
    coalesce(table_stage, 'UNKNOWN') AS count_stage
FROM stripped
