-- Each report's episode and validation dates, and whether they are recent enough.
WITH digits AS (
    SELECT
        metadata_file,
        trim(COLUMNS('^(start|create|update)_date$'), {{white_space}})
            .regexp_extract('^[0-9]{8}').regexp_replace('^0000', 'none') AS '\1_day'
    FROM reports
),
days AS (
    SELECT metadata_file, try_strptime(COLUMNS('(.*_day)'), '%Y%m%d')::DATE AS '\1' FROM digits
)
SELECT
    metadata_file,
    start_day AS established_date,
    least(create_day, update_day) AS validation_date,
    coalesce(year(established_date) >= 2019, false) AS keep_established,
    coalesce(year(validation_date) >= 2020, false) AS keep_validation
FROM days
