"""DuckDB SQL stating what the profiling jobs return."""

from sparkfolio.sources.schemas import RAW_DDL

_DOUBLE = "double"


def _cols(table: str) -> list[tuple[str, str]]:
    return [tuple(item.split()) for item in RAW_DDL[table].split(",")]


TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {i + 1} AS position, '{c}' AS column_name, '{ty}' AS data_type, count(*) AS rows, "
    f"count(*) - count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if ty == _DOUBLE else ''}) AS non_null, "
    f"count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if ty == _DOUBLE else ''}) AS nulls FROM {t}"
    for t in RAW_DDL for i, (c, ty) in enumerate(_cols(t)))

DUPLICATE_ROW_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) "
    f"AS distinct_rows, (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS extra_copies"
    for t in RAW_DDL)

CARDINALITY_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values, "
    f"count(*) FILTER (WHERE {c} IS NULL) > 0 AS has_null, count(DISTINCT {c}) <= 1 AS constant, "
    f"count(DISTINCT {c}) = 2 AS binary FROM {t}"
    for t in RAW_DDL for c, _ in _cols(t))

SUBSCRIBER_ID_CHECK_SQL = """
SELECT customer_id, coalesce(regexp_full_match(customer_id, '[0-9]{7}-[A-Z]{5}'), false) AS valid,
       CASE WHEN coalesce(regexp_full_match(customer_id, '[0-9]{7}-[A-Z]{5}'), false) AND substr(customer_id, 1, 1) = '0'
            THEN nullif(ltrim(substr(customer_id, 1, 7), '0'), '') END AS number_part
FROM subscribers"""
