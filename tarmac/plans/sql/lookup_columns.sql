-- The lookup table's columns, with their numbers of rows and of values.
SELECT unnest(columns, recursive := true)
FROM (
    SELECT list_transform([
        {n: 'airport_id', t: 'bigint', filled: count(airport_id)},
        {n: 'name', t: 'string', filled: count(name)},
        {n: 'city', t: 'string', filled: count(city)},
        {n: 'country', t: 'string', filled: count(country)},
        {n: 'iata', t: 'string', filled: count(iata)},
        {n: 'icao', t: 'string', filled: count(icao)},
        {n: 'latitude', t: 'double', filled: count(latitude)},
        {n: 'longitude', t: 'double', filled: count(longitude)},
        {n: 'altitude', t: 'int', filled: count(altitude)},
        {n: 'timezone', t: 'string', filled: count(timezone)},
        {n: 'dst', t: 'string', filled: count(dst)},
        {n: 'database_timezone_type', t: 'string', filled: count(database_timezone_type)},
        {n: 'source', t: 'string', filled: count(source)}
    ], lambda c, number: {
        column_name: c.n, column_no: number::INT, data_type: c.t, rows_when_new: 0::BIGINT,
        row_count: count(*), filled_count: c.filled
    }) AS columns
    FROM airport_lookup
)
