"""DuckDB SQL fragments stating, independently of Spark, how the raw tables
are read.  The per-analysis SQL in the plan modules builds on these; tests run
it over the same Parquet tables and compare with the Spark result."""

# Numeric JSON value: bare number, or a string holding a decimal (blanks
# allowed); NaN and infinities rejected.
_NUM = r"""(CASE
  WHEN json_type(j, '{p}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       AND isfinite(TRY_CAST(j ->> '{p}' AS DOUBLE)) THEN TRY_CAST(j ->> '{p}' AS DOUBLE)
  WHEN json_type(j, '{p}') = 'VARCHAR'
       AND regexp_matches(j ->> '{p}', '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$')
    THEN TRY_CAST(regexp_extract(j ->> '{p}', '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1) AS DOUBLE)
END)"""
_INT = r"""(CASE
  WHEN json_type(j, '{p}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '{p}' AS BIGINT)
  WHEN json_type(j, '{p}') = 'VARCHAR' AND regexp_matches(j ->> '{p}', '^[0-9]+$')
    THEN TRY_CAST(j ->> '{p}' AS BIGINT)
END)"""
_STR = "(CASE WHEN json_type(j, '{p}') = 'VARCHAR' THEN j ->> '{p}' END)"


def num(path: str) -> str:
    """DuckDB: numeric JSON value at ``path`` of column j."""
    return _NUM.format(p=path)


def integer(path: str) -> str:
    """DuckDB: integer JSON value at ``path`` of column j."""
    return _INT.format(p=path)


def string(path: str) -> str:
    """DuckDB: string JSON value at ``path`` of column j."""
    return _STR.format(p=path)


def _object(src: str) -> str:
    return (f"CASE WHEN json_valid({src}) AND json_type({src}) = 'OBJECT' "
            f"AND rtrim({src}, ' \t\r\n') LIKE '%}}' THEN {src} END")


# CTEs: bq/rq classify every dump line (reason null = usable);
# biz and rev hold the typed rows.
PARSED_DUMPS_SQL = f"""
b0 AS (SELECT line_no, line, replace(line, '\\\\n', '') AS s FROM business_json),
b1 AS (SELECT line_no, line, {_object('s')} AS j FROM b0),
bq AS (
  SELECT line_no, line,
    CASE WHEN j IS NULL THEN 'not_json'
         WHEN coalesce(length({string('$.business_id')}), 0) = 0 THEN 'missing_id' END AS reason,
    {string('$.business_id')} AS business_id, {string('$.name')} AS name,
    {string('$.full_address')} AS full_address, {string('$.city')} AS city,
    CASE WHEN json_type(j, '$.is_open') = 'BOOLEAN' THEN (j ->> '$.is_open')::BOOLEAN ELSE false END AS is_open,
    CASE WHEN json_type(j, '$.categories') = 'ARRAY' THEN json_extract_string(j, '$.categories[*]') END AS categories,
    {num('$.stars')} AS stars, {integer('$.review_count')} AS review_count
  FROM b1),
biz AS (SELECT * EXCLUDE (line, reason) FROM bq WHERE reason IS NULL),
r0 AS (SELECT line_no, line, replace(line, '\\\\n', '') AS s FROM review_json),
r1 AS (SELECT line_no, line, {_object('s')} AS j FROM r0),
rq AS (
  SELECT line_no, line,
    CASE WHEN j IS NULL THEN 'not_json'
         WHEN coalesce(length({string('$.review_id')}), 0) = 0
           OR coalesce(length({string('$.user_id')}), 0) = 0
           OR coalesce(length({string('$.business_id')}), 0) = 0 THEN 'missing_id'
         WHEN {num('$.stars')} IS NULL THEN 'bad_stars' END AS reason,
    {string('$.review_id')} AS review_id, {string('$.user_id')} AS user_id,
    {string('$.business_id')} AS business_id, {num('$.stars')} AS stars,
    {string('$.text')} AS text,
    CASE WHEN regexp_matches({string('$.date')}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
         THEN TRY_CAST({string('$.date')} AS DATE) END AS review_date,
    CASE WHEN json_type(j, '$.votes') = 'OBJECT' THEN {integer('$.votes.funny')} END AS votes_funny,
    CASE WHEN json_type(j, '$.votes') = 'OBJECT' THEN {integer('$.votes.useful')} END AS votes_useful,
    CASE WHEN json_type(j, '$.votes') = 'OBJECT' THEN {integer('$.votes.cool')} END AS votes_cool,
    {string('$.user')} AS display_user
  FROM r1),
rev AS (SELECT * EXCLUDE (line, reason) FROM rq WHERE reason IS NULL),
food AS (
  SELECT * FROM biz
  WHERE coalesce(list_bool_or(list_transform(categories, lambda c: coalesce(
      contains(c, 'Food') OR contains(c, 'food') OR contains(c, 'Restaurant')
      OR contains(c, 'restaurant'), false))), false)),
lab AS (
  SELECT r.line_no AS review_line_no, b.line_no AS business_line_no,
         replace(b.city, ' ', '') AS city_key, r.review_id, r.user_id, r.business_id,
         b.name, r.text, r.stars, r.review_date,
         CASE WHEN r.stars > 3 THEN 1 ELSE 0 END AS positive_label,
         CASE WHEN r.stars > 3 THEN 0 ELSE 1 END AS negative_label
  FROM rev r JOIN food b ON r.business_id = b.business_id
  WHERE r.text IS NOT NULL),
city_biz AS (
  SELECT DISTINCT business_id, replace(city, ' ', '') AS city_key FROM biz WHERE city IS NOT NULL),
cr AS (
  SELECT c.city_key, r.line_no AS review_line_no, r.review_id, r.user_id, r.business_id, r.stars
  FROM rev r JOIN city_biz c ON r.business_id = c.business_id)
"""


def with_dumps(body: str) -> str:
    """A full query: the parsed-dump CTEs followed by ``body``'s own CTEs/select.
    ``body`` starts either with ``, name AS (...)`` or with ``SELECT``."""
    body = body.strip()
    if body.startswith(","):
        return "WITH " + PARSED_DUMPS_SQL + body
    return "WITH " + PARSED_DUMPS_SQL + "\n" + body
