"""Medium description cleaning and rule-based classification as column expressions.

The cleaning keeps the semantics of Python's ``re``/``str`` whitespace handling: every
character that is neither an ASCII letter nor Unicode whitespace becomes a space, ASCII
letters are upper-cased, Unicode whitespace is stripped from both ends and each run of two
or more whitespace characters becomes one space.  A single inner tab or no-break space is
kept as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unicode whitespace as Python's str.isspace() defines it: \t \n \v \f \r, U+001C..U+001F,
# U+0085 and the separator categories (space, U+00A0, U+1680, U+2000..U+200A, U+2028,
# U+2029, U+202F, U+205F, U+3000).  Java and RE2 both accept this class.
WS = r"\t-\r\x{1C}-\x{1F}\x{85}\p{Z}"
JAVA_WS = r"\t-\r\x1C-\x1F\x{85}\p{Z}"

UNDEFINED = "UNDEFINED"
REMOVE = "REMOVE"


def normalise_medium(col: Column | str) -> Column:
    """Clean a raw medium description into the canonical text the rules compare."""
    c = F.col(col) if isinstance(col, str) else col
    spaced = F.regexp_replace(c, rf"[^A-Za-z{JAVA_WS}]", " ")
    upper = F.upper(spaced)
    stripped = F.regexp_replace(upper, rf"^[{JAVA_WS}]+|[{JAVA_WS}]+$", "")
    return F.regexp_replace(stripped, rf"[{JAVA_WS}]{{2,}}", " ")


def rule_list(rules: DataFrame) -> Column:
    """The rule table as one array by ``rule_pos``, from a scalar subquery."""
    return rules.agg(F.sort_array(F.collect_list(F.struct("rule_pos", "test", "pattern", "target")))).scalar()


def matching_rules(normalised: Column, ordered: Column) -> Column:
    """The rules of a ``rule_list`` column that match the cleaned text, in their order.

    ``contains`` is a plain substring test, ``equals`` an exact comparison; any other test
    fails the job.  A null text matches nothing.
    """
    def matches(rule: Column) -> Column:
        return (F.when(rule["test"] == "contains", F.instr(normalised, rule["pattern"]) > 0)
                .when(rule["test"] == "equals", normalised == rule["pattern"])
                .otherwise(F.raise_error(F.concat(F.lit("unknown rule test "), F.coalesce(rule["test"], F.lit("null"))))
                           .cast("boolean")))

    return F.filter(ordered, matches)


def first_match(normalised: Column, ordered: Column) -> Column:
    """The target of the first matching rule, UNDEFINED when none matches."""
    return F.coalesce(F.get(matching_rules(normalised, ordered), 0)["target"], F.lit(UNDEFINED))


def classify(df: DataFrame, medium_col: str, rules: DataFrame, out_col: str = "class",
             keep_normalised: str | None = None) -> DataFrame:
    """Attach the rule-based class of ``medium_col`` to every row of ``df``, without a shuffle.

    The rules run once per row, so pass distinct descriptions where rows repeat them.
    """
    norm_col = keep_normalised or "__norm"
    with_norm = df.withColumns({norm_col: normalise_medium(medium_col), "__rules": rule_list(rules)})
    out = with_norm.withColumn(out_col, first_match(F.col(norm_col), F.col("__rules"))).drop("__rules")
    return out if keep_normalised else out.drop(norm_col)


def class_position(name: Column, classes: DataFrame) -> Column:
    """The ``config_pos`` of a class name, null when it is not configured."""
    entries = classes.groupBy("class").agg(F.max("config_pos").cast("int").alias("config_pos"))
    return F.try_element_at(entries.agg(F.map_from_entries(F.collect_list(F.struct("class", "config_pos")))).scalar(), name)


def class_hints(df: DataFrame, upper_text: Column, classes: DataFrame, out_col: str) -> DataFrame:
    """``df`` with the class of the greatest ``config_pos`` whose name occurs in ``upper_text``, else null."""
    entry = F.struct((-F.col("config_pos")).alias("order"), "class")
    listed = df.withColumns({"__text": upper_text, "__classes": classes.agg(F.sort_array(F.collect_list(entry))).scalar()})
    named = F.filter("__classes", lambda c: F.instr(F.col("__text"), c["class"]) > 0)
    return listed.withColumn(out_col, F.get(named, 0)["class"]).drop("__text", "__classes")
