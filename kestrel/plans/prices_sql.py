"""DuckDB SQL that states what the house-line reports return, for cross-checking.

Runs over the raw ``price_lines`` table registered as a view of that name.
"""

from kestrel.functions.numbers import DECIMAL_NUMBER

_WORDS = "nan|inf|\\+inf|-inf|infinity"

_LINES = f"""
raw AS (
  SELECT file, line_no, value,
         CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS line
  FROM price_lines
),
fl AS (
  SELECT *, list_transform(string_split(line, ','), lambda x: trim(x, ' ' || chr(9))) AS fields FROM raw
),
checked AS (
  SELECT *,
    CASE
      WHEN trim(line, ' ' || chr(9)) = '' THEN 'empty'
      WHEN len(fields) <> 12 THEN 'width'
      WHEN len(list_filter(fields, lambda x: NOT (regexp_full_match(x, '{DECIMAL_NUMBER}')
                                             OR regexp_full_match(lower(x), '{_WORDS}')))) > 0 THEN 'not_number'
      WHEN len(list_filter(fields, lambda x: regexp_full_match(lower(x), '{_WORDS}')
                                        OR isinf(TRY_CAST(x AS DOUBLE)))) > 0 THEN 'not_finite'
    END AS reason
  FROM fl
),
valid AS (
  SELECT file, line_no,
         {", ".join(f"CAST(fields[{i + 1}] AS DOUBLE) AS c{i}" for i in range(12))}
  FROM checked WHERE reason IS NULL
)"""

PRICE_LINE_COUNT_SQL = "SELECT count(*)::BIGINT AS line_count FROM price_lines"

PRICE_FILE_REPORT_SQL = f"""WITH {_LINES}
SELECT file, count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE reason IS NULL)::BIGINT AS n_valid,
       count(*) FILTER (WHERE reason = 'empty')::BIGINT AS n_empty,
       count(*) FILTER (WHERE reason = 'width')::BIGINT AS n_width,
       count(*) FILTER (WHERE reason = 'not_number')::BIGINT AS n_not_number,
       count(*) FILTER (WHERE reason = 'not_finite')::BIGINT AS n_not_finite
FROM checked GROUP BY file"""

PRICE_LINE_QUARANTINE_SQL = f"WITH {_LINES} SELECT file, line_no, value, reason FROM checked WHERE reason IS NOT NULL"

PRICE_LINES_PARSE_SQL = f"WITH {_LINES} SELECT * FROM valid"

PRICE_SPLIT_ASSIGNMENT_SQL = f"""WITH {_LINES}
SELECT file, line_no, position, position <= (n * 85) // 100 AS train_85, position <= (n * 75) // 100 AS train_75
FROM (SELECT file, line_no, row_number() OVER (ORDER BY file, line_no) AS position, count(*) OVER () AS n
      FROM valid)"""

PRICE_FEATURES_LINEAR_SQL = f"""WITH {_LINES}
SELECT file, line_no, [c0, c1, c2, c3, c4, c5, c6, c7, c8, c9, c10] AS features, c11 AS label FROM valid"""

PRICE_FEATURES_LOGISTIC_SQL = f"""WITH {_LINES}
SELECT file, line_no, [c0, c1, c2, c3, c4, c5, c6, c7, c8, c9, c11] AS features, c10 AS label FROM valid"""


def _train(percent: int) -> str:
    return f"""
ranked AS (SELECT *, row_number() OVER (ORDER BY file, line_no) AS position, count(*) OVER () AS n FROM valid),
train AS (SELECT * FROM ranked WHERE position <= (n * {percent}) // 100)"""


_LINEAR_TERMS = [f"c{i}" for i in range(11)]
_LOGISTIC_TERMS = [f"c{i}" for i in range(10)] + ["c11"]

# Gradient at the default all-zero weights: the residual is -y (linear) or 0.5 - y (logistic).
LINEAR_GRADIENT_SQL = f"""WITH {_LINES}, {_train(85)},
g AS (SELECT {", ".join(f"avg(-c11 * {t}) AS {t}" for t in _LINEAR_TERMS)}, avg(-c11) AS intercept FROM train)
SELECT unnest({[*_LINEAR_TERMS, "intercept"]}) AS term,
       unnest([{", ".join([*_LINEAR_TERMS, "intercept"])}]) AS gradient FROM g"""

LOGISTIC_GRADIENT_SQL = f"""WITH {_LINES}, {_train(75)},
g AS (SELECT {", ".join(f"avg((0.5 - c10) * {t}) AS {t}" for t in _LOGISTIC_TERMS)}, avg(0.5 - c10) AS intercept
      FROM train)
SELECT unnest({[*_LOGISTIC_TERMS, "intercept"]}) AS term,
       unnest([{", ".join([*_LOGISTIC_TERMS, "intercept"])}]) AS gradient FROM g"""
