"""Shared DuckDB fragments for the SQL statements that the tests compare the jobs with.

The fragments restate the same rules independently of the Spark code: normalisation with
RE2 patterns, rule matching as a conditional join taking the lowest rule_pos.
"""

# Unicode whitespace as Python's str.isspace() defines it (RE2 syntax).
WS = r"\t-\r\x{1C}-\x{1F}\x{85}\p{Z}"


def norm_sql(expr: str) -> str:
    """DuckDB expression normalising a medium description."""
    spaced = f"regexp_replace({expr}, '[^A-Za-z{WS}]', ' ', 'g')"
    stripped = f"regexp_replace(upper({spaced}), '^[{WS}]+|[{WS}]+$', '', 'g')"
    return f"regexp_replace({stripped}, '[{WS}]{{2,}}', ' ', 'g')"


def classified_cte(source: str, col: str, name: str = "classified") -> str:
    """CTE ``name(<col>, norm, class)`` for each distinct value of ``source.col``."""
    return f"""
__d AS (SELECT DISTINCT {col} AS v FROM {source}),
__n AS (SELECT v, {norm_sql('v')} AS norm FROM __d),
__hit AS (
  SELECT __n.v, arg_min(r.target, r.rule_pos) AS target
  FROM __n JOIN medium_rules r
    ON (r.test = 'contains' AND contains(__n.norm, r.pattern))
    OR (r.test = 'equals' AND __n.norm = r.pattern)
  GROUP BY __n.v),
{name} AS (
  SELECT __n.v AS {col}, __n.norm, coalesce(__hit.target, 'UNDEFINED') AS class
  FROM __n LEFT JOIN __hit ON __n.v IS NOT DISTINCT FROM __hit.v)"""
