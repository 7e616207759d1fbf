-- Typed booleans: only 'true' in any letter case is true, NULL or '' is NULL, all else false.
SELECT column_name, raw,
       CASE WHEN raw IS NULL OR raw = '' THEN NULL ELSE lower(raw) = 'true' END AS value
FROM (
    SELECT DISTINCT 'virtual' AS column_name, virtual AS raw FROM datasheets
    UNION
    SELECT DISTINCT 'is_faction_keyword', is_faction_keyword FROM datasheet_keywords
) t
