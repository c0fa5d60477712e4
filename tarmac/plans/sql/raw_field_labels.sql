-- The field names that headers and messages are expected to have.
SELECT unnest([
    'Airport ID', 'Name', 'City', 'Country', 'IATA', 'ICAO', 'Latitude', 'Longitude', 'Altitude',
    'Timezone', 'DST', 'Database Timezone', 'Type', 'Source'
]) AS label
