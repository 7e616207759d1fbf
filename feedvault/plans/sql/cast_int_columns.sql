-- Integer texts: surrounding blanks, optional sign, ASCII digits with single underscores between digits.
WITH raw AS (
    SELECT DISTINCT 'wargear.line' AS column_name, line AS raw FROM datasheet_wargear
    UNION SELECT DISTINCT 'wargear.line_in_wargear', line_in_wargear FROM datasheet_wargear
    UNION SELECT DISTINCT 'abilities.line', line FROM datasheet_abilities
), core AS (
    SELECT column_name, raw,
           CASE WHEN regexp_full_match(regexp_replace(raw, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(_[0-9]+)*')
                THEN replace(regexp_replace(raw, '^\s+|\s+$', '', 'g'), '_', '') END AS digits
    FROM raw
)
SELECT column_name, raw,
       TRY_CAST(digits AS BIGINT) AS value,
       CASE WHEN TRY_CAST(digits AS BIGINT) IS NULL THEN NULL
            ELSE TRY_CAST(digits AS BIGINT) BETWEEN -2147483648 AND 2147483647 END AS fits
FROM core
