-- Each source's reject rate and commonest error.
WITH checked AS (
    SELECT source, errors FROM checked_inputs WHERE input = 'messages'
), commonest AS (
    SELECT source AS of_source, label
    FROM (SELECT source, unnest(errors) AS label FROM checked)
    GROUP BY source, label
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY count(*) DESC, label) = 1
)
SELECT source AS raw_source, count(*) AS received, count(*) FILTER (len(errors) > 0) AS rejected,
    rejected / received AS reject_rate, any_value(label) AS top_error
FROM checked LEFT JOIN commonest ON source IS NOT DISTINCT FROM of_source
GROUP BY source
