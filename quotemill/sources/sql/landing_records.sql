-- Every landing line split into its fields, beside the field names of its file's header.
WITH split AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*|),)*') THEN [
            if(field LIKE '"%', replace(field[2:-3], '""', '"'), field[:-2])
            FOR field IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",][^,]*|),')
        ] END AS fields
    FROM landing_lines
)
SELECT *, first(fields) OVER file AS header, row_number() OVER file = 1 AS is_header
FROM split
WINDOW file AS (PARTITION BY folder_id, file_name ORDER BY line_id)
