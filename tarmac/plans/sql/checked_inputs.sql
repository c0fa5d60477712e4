-- The cleaned records with their errors, sorted by column.
SELECT *, list_filter([
    CASE WHEN airport_id IS NULL THEN 'airport_id:null' END,
    CASE WHEN altitude IS NULL THEN 'altitude:null' END,
    CASE WHEN city IS NULL THEN 'city:null'
        WHEN contains(city, chr(0)) OR length(rtrim(city, ' ')) > 255 THEN 'city:width' END,
    CASE WHEN country IS NULL THEN 'country:null'
        WHEN contains(country, chr(0)) OR length(rtrim(country, ' ')) > 255
            THEN 'country:width' END,
    CASE WHEN dst IS NULL THEN 'dst:null'
        WHEN contains(dst, chr(0)) OR length(rtrim(dst, ' ')) > 10 THEN 'dst:width' END,
    CASE WHEN iata IS NULL THEN 'iata:null'
        WHEN contains(iata, chr(0)) OR length(rtrim(iata, ' ')) > 10 THEN 'iata:width' END,
    CASE WHEN icao IS NULL THEN 'icao:null'
        WHEN contains(icao, chr(0)) OR length(rtrim(icao, ' ')) > 10 THEN 'icao:width' END,
    CASE WHEN latitude IS NULL THEN 'latitude:null' END,
    CASE WHEN longitude IS NULL THEN 'longitude:null' END,
    CASE WHEN name IS NULL THEN 'name:null'
        WHEN name = '' THEN 'name:empty'
        WHEN contains(name, chr(0)) OR length(rtrim(name, ' ')) > 255 THEN 'name:width' END,
    CASE WHEN source IS NULL THEN 'source:null'
        WHEN contains(source, chr(0)) OR length(rtrim(source, ' ')) > 255 THEN 'source:width' END,
    CASE WHEN timezone IS NULL THEN 'timezone:null'
        WHEN contains(timezone, chr(0)) OR length(rtrim(timezone, ' ')) > 50
            THEN 'timezone:width' END
], lambda label: label IS NOT NULL) AS errors
FROM cleaned_inputs
