-- Per input and airport, the accepted record that arrived last.
SELECT * FROM stored_inputs
QUALIFY row_number() OVER (PARTITION BY input, airport_id ORDER BY arrival DESC) = 1
