-- Stored airports with their texts trimmed and in upper case; missing ones are null.
SELECT airport_id, country AS exact_country,
    translate(
        nullif(nullif(trim(COLUMNS('^(name|city|country|iata|icao)$'), ' '), ''), '\N'),
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    ) AS '\1'
FROM airport_lookup
