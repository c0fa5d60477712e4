-- The lookup table after the corrections, in a database that can't hold NaN or infinity.
SELECT * REPLACE (
    CASE WHEN isfinite(latitude) THEN latitude END AS latitude,
    CASE WHEN isfinite(longitude) THEN longitude END AS longitude
)
FROM lookup_after_corrections
