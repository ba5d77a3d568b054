-- Each raw record with the fields of its header and its own; null where malformed.
SELECT * EXCLUDE (parts), parts[1] AS headers, parts[2] AS fields
FROM (
    SELECT *, [
        CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') THEN [
            if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",\r\n]*),', 1)
        ] END
        FOR line IN [header_text, record_text]
    ] AS parts
    FROM csv_records
)
