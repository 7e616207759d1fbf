-- Errata dates: the text before the first space split on '.'; three parts are day, month, year.
WITH raw AS (SELECT DISTINCT errata_date AS raw FROM rulebooks),
parts AS (SELECT raw, string_split(split_part(raw, ' ', 1), '.') AS p FROM raw),
shaped AS (
    SELECT raw, p, raw IS NOT NULL AND len(p) = 3 AS three,
           raw IS NOT NULL AND len(p) = 3
             AND regexp_full_match(p[1], '[0-9]+') AND regexp_full_match(p[2], '[0-9]+')
             AND regexp_full_match(p[3], '[0-9]{4}') AND p[3] <> '0000' AS digits
    FROM parts
), typed AS (
    SELECT raw, three,
           CASE WHEN digits THEN TRY_CAST(
               p[3] || '-' || lpad(CAST(TRY_CAST(p[2] AS BIGINT) AS VARCHAR), 2, '0') || '-' ||
               lpad(CAST(TRY_CAST(p[1] AS BIGINT) AS VARCHAR), 2, '0') AS DATE) END AS value
    FROM shaped
)
SELECT raw, value, three AND value IS NULL AS violation FROM typed
