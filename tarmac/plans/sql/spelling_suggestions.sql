-- Country spellings, each with the best three times as frequent one within two edits.
WITH spellings AS (
    SELECT country, count(*) AS airport_count, lower(trim(country, ' ')) AS folded
    FROM airport_lookup
    GROUP BY country
    HAVING length(folded) >= 4
), pairs AS (
    -- levenshtein counts bytes, so each pair's letters are first renamed to single bytes.
    SELECT rare, common, list_distinct(string_split(rare.folded || common.folded, '')) AS letters,
        array_to_string(letters, '') AS wide,
        array_to_string(list_transform(letters, lambda _, number: chr(number::INT)), '') AS narrow
    FROM spellings rare JOIN spellings common ON common.airport_count >= 3 * rare.airport_count
)
SELECT rare.country, rare.airport_count, common.country AS suggested_country,
    levenshtein(translate(rare.folded, wide, narrow), translate(common.folded, wide, narrow))::INT
        AS edit_distance
FROM pairs
WHERE edit_distance <= 2
QUALIFY row_number() OVER (
    PARTITION BY rare.country ORDER BY edit_distance, common.airport_count DESC, common.country
) = 1
