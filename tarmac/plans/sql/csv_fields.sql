-- Every field of every readable CSV file. Row 0 is the header; empty lines are left out.
WITH texts AS (
    SELECT file_id,
        (try(decode(file_bytes)))
            .regexp_replace('^\x{FEFF}', '')
            .regexp_replace('\r\n?', chr(10), 'g')
            || chr(10) AS text
    FROM airport_files
), tokens AS (
    SELECT file_id, unnest(list) AS token, generate_subscripts(list, 1) AS token_no
    FROM (SELECT *, regexp_extract_all(text, '(?:"(?:[^"]|"")*"|[^,\n]*)[,\n]') AS list FROM texts)
), lined AS (
    SELECT *, count(*) FILTER (ends_with(token, chr(10))) OVER (
        PARTITION BY file_id ORDER BY token_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS line_no
    FROM tokens
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY file_id, line_no ORDER BY token_no) AS field_no
    FROM lined
    QUALIFY field_no > 1 OR token <> chr(10)
)
SELECT file_id, field_no,
    count(*) FILTER (field_no = 1 AND line_no > 0)
        OVER (PARTITION BY file_id ORDER BY token_no) AS row_no,
    CASE WHEN starts_with(token, '"') THEN replace(token[2:-3], '""', '"')
        ELSE left(token, -1)
    END AS text
FROM placed
