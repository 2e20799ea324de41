"""Reports on the CSV landing table in DuckDB SQL."""

# Split each record into fields: raw (field), unquoted (cell), and unquoted and trimmed (word).
FIELDS = r"""
split AS (
    SELECT *, regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS parts
    FROM erp_csv_records
),
fields AS (
    SELECT *, if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field) AS cell,
        regexp_replace(cell, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS word
    FROM (
        SELECT * EXCLUDE (parts), len(parts) AS n_fields, coalesce(parts[ordinal], '') AS field
        FROM (
            SELECT record_id, table_name, file_id, line_no, parts, width,
                unnest(range(1, width + 1))::INT AS ordinal
            FROM split
            JOIN (SELECT DISTINCT table_name, len(parts) AS width FROM split WHERE line_no = 1)
            USING (table_name)
        )
    )
)"""

_CELL_TYPE = r"""
CASE WHEN word = '' THEN 'BLANK'
    WHEN lower(word) IN ('true', 'false') THEN 'BOOLEAN'
    WHEN word SIMILAR TO '0|[1-9]\d{0,9}' THEN 'INTEGER'
    WHEN word SIMILAR TO '\d+' THEN 'TEXT'
    WHEN regexp_replace(lower(word), '\d+(_\d+)*', '0', 'g')
        SIMILAR TO '[+-]?((0|0\.|0\.0|\.0)(e[+-]?0)?|nan|inf|infinity)' THEN 'NUMERIC'
    WHEN word LIKE '0000%' THEN 'TEXT'
    WHEN word SIMILAR TO '\d{4}(-\d\d?){2}'
        AND try_strptime(word, '%Y-%m-%d') IS NOT NULL THEN 'DATE'
    WHEN word SIMILAR TO '\d{4}(-\d\d?){2} \d\d?(:\d\d?){2}'
        AND try_strptime(word, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 'TIMESTAMP'
    ELSE 'TEXT' END"""

# Infer a column's type from a list of its cell types.
_INFERRED_TYPE = """
CASE list_sort(list_filter(list_distinct({types}), lambda kind: kind <> 'BLANK'))
    WHEN ['BOOLEAN'] THEN 'BOOLEAN' WHEN ['INTEGER'] THEN 'INTEGER' WHEN ['DATE'] THEN 'DATE'
    WHEN ['NUMERIC'] THEN 'NUMERIC' WHEN ['INTEGER', 'NUMERIC'] THEN 'NUMERIC'
    WHEN ['TIMESTAMP'] THEN 'TIMESTAMP' WHEN ['DATE', 'TIMESTAMP'] THEN 'TIMESTAMP'
    ELSE 'TEXT' END"""

TYPED_CELLS = f"""
{FIELDS},
cells AS (SELECT *, {_CELL_TYPE} AS cell_type FROM fields WHERE line_no <> 1),
headers AS (SELECT table_name, file_id, ordinal, word AS column_name FROM fields WHERE line_no = 1),
typed_columns AS (
    SELECT table_name, ordinal, column_name,
        {_INFERRED_TYPE.format(types="list(DISTINCT cell_type)")} AS column_type
    FROM (SELECT DISTINCT * EXCLUDE (file_id) FROM headers)
    LEFT JOIN cells USING (table_name, ordinal)
    GROUP BY table_name, ordinal, column_name
)"""

# Validate against a declared schema: each record's values as text and its first invalid ordinal.
DECLARED_LOAD = r"""
checked AS (
    SELECT record_id, any_value(n_fields) = len({types}) AS is_complete,
        list(CASE WHEN field <> '' THEN if({types}[ordinal] = 'text', cell, word) END
            ORDER BY ordinal) AS v,
        min(ordinal) FILTER (field <> '' AND NOT CASE {types}[ordinal]
            WHEN 'text' THEN true
            WHEN 'int' THEN word SIMILAR TO '[+-]?\d+' AND try_cast(word AS INT) IS NOT NULL
            WHEN 'bigint' THEN word SIMILAR TO '[+-]?\d+' AND try_cast(word AS BIGINT) IS NOT NULL
            WHEN 'decimal' THEN word SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)'
                AND try_cast(word AS DECIMAL(14, {scale})) IS NOT NULL
            ELSE word SIMILAR TO '\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d' AND word NOT LIKE '0000%'
                AND try_strptime(word, '%Y-%m-%d %H:%M:%S') IS NOT NULL END) AS rejected
    FROM fields WHERE table_name = '{table}' AND line_no <> 1 GROUP BY record_id
)"""

CELL_TYPE_PROFILE = f"""
WITH {TYPED_CELLS}
SELECT table_name, column_name, cell_type, count(*) AS n
FROM cells JOIN typed_columns USING (table_name, ordinal) GROUP BY ALL"""

CREATE_RAW_TABLES = rf"""
WITH {TYPED_CELLS},
sizes AS (
    SELECT table_name, ordinal, max(try_cast(word AS DOUBLE)) AS largest,
        max(len(regexp_replace(split_part(word, '.', 2), '\D', '', 'g'))) AS places,
        max(len(regexp_replace(split_part(word, '.', 1), '\D', '', 'g'))) + places AS digits,
        bool_or(lower(word) SIMILAR TO '.*[en].*') AS is_floating
    FROM cells GROUP BY table_name, ordinal
)
SELECT table_name, ordinal, column_name, CASE column_type
    WHEN 'TEXT' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
    WHEN 'INTEGER' THEN if(largest > 2147483647, 'bigint', 'int')
    WHEN 'NUMERIC' THEN
        if(is_floating OR digits > 38, 'double', 'decimal(' || digits || ',' || places || ')')
    ELSE lower(column_type) END AS stored_type
FROM typed_columns LEFT JOIN sizes USING (table_name, ordinal)"""

INFERENCE_SAMPLE_AUDIT = f"""
WITH {TYPED_CELLS},
placed AS (
    SELECT *,
        row_number() OVER (PARTITION BY table_name, ordinal ORDER BY file_id, line_no) AS place
    FROM cells
)
SELECT sample_size, table_name, column_name,
    {_INFERRED_TYPE.format(types="list(cell_type) FILTER (place <= sample_size)")} AS sample_type,
    column_type AS full_type, sample_type <> full_type AS differs
FROM (SELECT *, unnest([1000, 5000, 50000]) AS sample_size FROM typed_columns)
LEFT JOIN placed USING (table_name, ordinal)
GROUP BY sample_size, table_name, column_name, column_type"""

CSV_SCHEMA_DRIFT = f"""
WITH {TYPED_CELLS},
per_file AS (
    SELECT table_name, file_id, column_name, list(DISTINCT cell_type) AS own
    FROM headers LEFT JOIN cells USING (table_name, file_id, ordinal) GROUP BY ALL
),
typed AS (
    SELECT table_name, file_id, column_name, {_INFERRED_TYPE.format(types="own")} AS file_type,
        {_INFERRED_TYPE.format(types="flatten(list(own) OVER delivery)")} AS running_type
    FROM per_file WINDOW delivery AS (PARTITION BY table_name, column_name ORDER BY file_id)
)
SELECT *, running_type <> lag(running_type, 1, running_type) OVER (
    PARTITION BY table_name, column_name ORDER BY file_id) AS changed
FROM typed"""

DISCOVER_CSV_KEYS = f"""
WITH {FIELDS},
headers AS (SELECT DISTINCT table_name, ordinal, word AS column_name FROM fields WHERE line_no = 1),
records AS (
    SELECT DISTINCT table_name, list(word ORDER BY ordinal) AS words
    FROM fields WHERE line_no <> 1 GROUP BY table_name, record_id
),
profiles AS MATERIALIZED (
    SELECT table_name, column_name, count(words) AS n_records,
        count(*) FILTER (words[ordinal] = '') AS n_blank,
        list_distinct(list(nullif(words[ordinal], ''))) AS held, len(held) AS n_distinct,
        n_distinct = n_records AND n_records > 0 AS is_key
    FROM headers LEFT JOIN records USING (table_name) GROUP BY table_name, column_name
)
SELECT own.* EXCLUDE (held),
    list_sort(list_distinct(list(other.table_name || '.' || other.column_name))) AS may_refer_to
FROM profiles own LEFT JOIN (FROM profiles WHERE is_key) other
    ON other.table_name <> own.table_name AND own.n_distinct BETWEEN 1 AND other.n_distinct
    AND list_has_all(other.held, own.held)
GROUP BY ALL"""

PAYMENT_TYPES = (
    "['bigint', 'bigint', 'text', 'int', 'decimal', 'text', 'time', 'time', 'time']"
)

LOAD_PAYMENTS_WITH_QUARANTINE = f"""
WITH {FIELDS}, {DECLARED_LOAD.format(table="payments", types=PAYMENT_TYPES, scale=2)}
SELECT record_id,
    CASE WHEN NOT is_complete THEN 'field_count' WHEN rejected > 0 THEN 'bad_value'
        ELSE 'loaded' END AS outcome,
    CASE WHEN is_complete THEN ['id', 'order_id', 'method', 'installments', 'amount', 'status',
        'paid_at', 'created_at', 'updated_at'][rejected] END AS bad_column,
    if(outcome = 'loaded', v[1], NULL)::BIGINT AS payment_id,
    if(outcome = 'loaded', v[5], NULL)::DECIMAL(14, 2) AS amount,
    if(outcome = 'loaded', v[7], NULL)::TIMESTAMP AS paid_at
FROM checked"""
