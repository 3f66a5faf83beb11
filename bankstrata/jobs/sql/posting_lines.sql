-- Every line of the posting files, split into fields and judged.
WITH split AS (
    SELECT file_name, line_no,
        regexp_full_match(line_text, '(("([^"]|"")*"|[^",]*),){19}("([^"]|"")*"|[^",]*)') AS is_well_formed,
        list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), nullif(field, ''))) AS f
    FROM cbs_csv_lines
),
forms AS (
    SELECT *, '-?\d{1,16}(\.\d{1,2})?' AS money, '\d{4}-\d\d-\d\d' AS day, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d' AS clock,
        day || ' ' || clock || '(\.\d{1,6})?' AS moment
    FROM split
)
SELECT file_name, line_no, f,
    line_no <> 1 AND NOT (coalesce(is_well_formed, false) AND list_bool_and([
        true,
        regexp_full_match(f[4], money), regexp_full_match(f[12], money),
        regexp_full_match(f[7], day), regexp_full_match(f[8], clock),
        regexp_full_match(f[9], moment), regexp_full_match(f[20], moment),
        f[19] IN ('0', '1'),
        list_bool_and(list_transform([f[7], f[9], f[20]],
            lambda text: text IS NULL
                OR coalesce(try_cast(text[:10] AS DATE) >= DATE '0001-01-01', false)))])) AS is_bad
FROM forms
