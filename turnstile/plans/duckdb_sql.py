"""Reference SQL, for DuckDB, stating what the jobs compute.

The tests register the Parquet tables as DuckDB views under their table names
and compare each job with its reference query. The layer definitions below
are written independently of the Spark code: UTF-8 repair on hex text, JSON
typing by ``json_type``, the payload time pattern by regular expression.
Timestamps come out as UTC ``TIMESTAMP`` values.
"""

from __future__ import annotations

from turnstile.domains import DOMAINS, Domain, GoldSpec
from turnstile.functions.times import PAYLOAD_TIME_PATTERN

# Well-formed UTF-8 sequences, as hex text.
_UTF8_VALID = (
    "[0-7][0-9A-F]"
    "|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]"
    "|E0[AB][0-9A-F][89AB][0-9A-F]"
    "|(?:E[1-9A-C]|E[EF])[89AB][0-9A-F][89AB][0-9A-F]"
    "|ED[89][0-9A-F][89AB][0-9A-F]"
    "|F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F][89AB][0-9A-F]"
    "|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
)
# Truncated prefixes of well-formed sequences: each is replaced by one U+FFFD.
_UTF8_TRUNCATED = (
    "F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F]"
    "|F[1-3][89AB][0-9A-F][89AB][0-9A-F]"
    "|F48[0-9A-F][89AB][0-9A-F]"
    "|F0(?:9[0-9A-F]|[AB][0-9A-F])"
    "|F[1-3][89AB][0-9A-F]"
    "|F48[0-9A-F]"
    "|E0[AB][0-9A-F]"
    "|(?:E[1-9A-C]|E[EF])[89AB][0-9A-F]"
    "|ED[89][0-9A-F]"
)


def decode(col: str) -> str:
    """Bytes to text with U+FFFD for each maximal invalid subsequence."""
    marked = f"regexp_replace(hex({col}), '({_UTF8_VALID})|({_UTF8_TRUNCATED})|(..)', '\\1<\\2\\3>', 'g')"
    return f"decode(unhex(replace(regexp_replace({marked}, '<[0-9A-F]+>', 'EFBFBD', 'g'), '<>', '')))"


def tidy(col: str) -> str:
    return (
        f"array_to_string(list_transform(string_split(trim({col}, ' '), ' '), "
        f"lambda w: upper(w[1:1]) || lower(w[2:])), ' ')"
    )


def utc(col: str) -> str:
    return f"make_timestamp(epoch_us({col}))"


def _text_field(name: str) -> str:
    path = f"'$.\"{name}\"'"
    return f"CASE WHEN json_type(obj, {path}) = 'VARCHAR' THEN json_extract_string(obj, {path}) END"


def _int_field(name: str) -> str:
    path = f"'$.\"{name}\"'"
    return (
        f"CASE WHEN json_type(obj, {path}) IN ('BIGINT', 'UBIGINT') "
        f"AND TRY_CAST(json_extract_string(obj, {path}) AS HUGEINT) BETWEEN -2147483648 AND 2147483647 "
        f"THEN CAST(json_extract_string(obj, {path}) AS INTEGER) END"
    )


def _parse_time(col: str) -> str:
    zoned = (
        f"CASE WHEN regexp_matches({col}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN {col} "
        f"WHEN length({col}) = 10 THEN {col} || 'T00:00:00Z' ELSE {col} || 'Z' END"
    )
    return (
        f"CASE WHEN regexp_matches({col}, '{PAYLOAD_TIME_PATTERN}') "
        f"THEN make_timestamp(epoch_us(TRY_CAST({zoned} AS TIMESTAMPTZ))) END"
    )


def layer_ctes(d: Domain) -> str:
    """CTEs ``<d>_landing``, ``<d>_bronze``, ``<d>_silver`` and ``<d>_rejects``."""
    f = d.fields
    typed = [_text_field(x) + f" AS {x}" for x in f[:4]] + [_int_field(x) + f" AS {x}" for x in f[4:6]]
    p = d.time_prefix
    checks = [(f"missing_{d.id_col}", f"{d.id_col} IS NULL")]
    checks += [(f"missing_{c}", f"{c} IS NULL") for c in d.required_text]
    checks += [(f"bad_{c}", f"coalesce({c} <= 0, true)") for c in (d.quantity, "price")]
    broken = " OR ".join(c for _, c in checks)
    reason = "CASE " + " ".join(f"WHEN {c} THEN '{r}'" for r, c in checks) + " END"
    text = set(d.text_cols)
    silver_cols = ", ".join(tidy(x) + f" AS {x}" if x in text else x for x in f[:6])
    return f"""{d.name}_landing AS (
  SELECT {decode('"key"')} AS "key", {decode('"value"')} AS "value", topic, "partition", "offset",
         {utc('"timestamp"')} AS "timestamp"
  FROM {d.log_table}
),
{d.name}_obj AS (
  SELECT *, CASE WHEN json_valid("value") THEN CASE WHEN json_type("value") = 'OBJECT' THEN "value" END END AS obj
  FROM {d.name}_landing
),
{d.name}_typed AS (
  SELECT "key", topic, "partition", "offset", "timestamp" AS kafka_timestamp, "value",
         {', '.join(typed)}, {_text_field('timestamp')} AS ts_text
  FROM {d.name}_obj
),
{d.name}_bronze AS (
  SELECT *, {_parse_time('ts_text')} AS {d.time_col} FROM {d.name}_typed
),
{d.name}_silver AS (
  SELECT {silver_cols}, CAST({d.quantity} AS BIGINT) * price AS {d.revenue}, {d.time_col},
         CAST(year({d.time_col}) AS INTEGER) AS {p}_year, CAST(month({d.time_col}) AS INTEGER) AS {p}_month,
         CAST(day({d.time_col}) AS INTEGER) AS {p}_day, CAST(hour({d.time_col}) AS INTEGER) AS {p}_hour,
         kafka_timestamp, topic, "partition", "offset"
  FROM {d.name}_bronze WHERE NOT ({broken})
),
{d.name}_rejects AS (
  SELECT topic, "partition", "offset", "value", {reason} AS reason
  FROM {d.name}_bronze WHERE {broken}
)"""


def with_layers(domains: tuple[Domain, ...], body: str) -> str:
    return "WITH " + ",\n".join(layer_ctes(d) for d in domains) + "\n" + body


def _avg2(total: str, count: str) -> str:
    return f"CAST((200 * CAST({total} AS HUGEINT) + {count}) // (2 * {count}) AS DOUBLE) / 100"


def gold_sql(d: Domain, spec: GoldSpec) -> str:
    cols = []
    for m in spec.measures:
        if m.kind == "count":
            cols.append(f"count(*) AS {m.name}")
        elif m.kind == "sum":
            cols.append(f"CAST(sum({m.column}) AS BIGINT) AS {m.name}")
        else:
            cols.append(f"{_avg2(f'sum({m.column})', 'count(*)')} AS {m.name}")
    order = f"{spec.key} ASC NULLS FIRST" if spec.sort_by is None else f"{spec.sort_by} DESC, {spec.key} ASC NULLS FIRST"
    body = (
        f"SELECT {spec.key}, {', '.join(cols)}, CAST(now() AS TIMESTAMP) AS gold_updated_at "
        f"FROM {d.name}_silver GROUP BY {spec.key} ORDER BY {order}"
    )
    return with_layers((d,), body)


def landing_sql(d: Domain) -> str:
    return with_layers((d,), f"SELECT * FROM {d.name}_landing")


def rejects_sql(d: Domain) -> str:
    return with_layers((d,), f"SELECT * FROM {d.name}_rejects")


def sales_union() -> str:
    parts = [
        f"SELECT '{d.name}' AS domain, {d.id_col} AS id, CAST({d.quantity} AS BIGINT) AS quantity, price, "
        f"{d.revenue} AS revenue, {d.time_col} AS payload_time, kafka_timestamp FROM {d.name}_silver"
        for d in DOMAINS
    ]
    return "sales AS (" + " UNION ALL ".join(parts) + ")"


def with_all(body: str) -> str:
    return "WITH " + ",\n".join([layer_ctes(d) for d in DOMAINS] + [sales_union()]) + "\n" + body


def all_logs() -> str:
    return " UNION ALL ".join(f"SELECT * FROM {d.log_table}" for d in DOMAINS)


def bronze_sql(d: Domain) -> str:
    fields = ", ".join(d.fields[:6])
    return with_layers(
        (d,),
        f'SELECT "key", topic, "partition", "offset", kafka_timestamp, {fields}, {d.time_col}, '
        f"CAST(now() AS TIMESTAMP) AS ingested_at FROM {d.name}_bronze",
    )


def silver_sql(d: Domain) -> str:
    p = d.time_prefix
    fields = ", ".join(d.fields[:6])
    return with_layers(
        (d,),
        f"SELECT {fields}, {d.revenue}, {d.time_col}, {p}_year, {p}_month, {p}_day, {p}_hour, kafka_timestamp, "
        f"CAST(now() AS TIMESTAMP) AS bronze_ingested_at, CAST(now() AS TIMESTAMP) AS silver_ingested_at "
        f"FROM {d.name}_silver",
    )


def layer_counts_sql() -> str:
    parts = []
    for d in DOMAINS:
        for layer in ("landing", "bronze", "silver", "rejects"):
            parts.append(f"SELECT '{d.name}' AS domain, '{layer}' AS layer, count(*) AS rows FROM {d.name}_{layer}")
    return with_layers(DOMAINS, " UNION ALL ".join(parts))
