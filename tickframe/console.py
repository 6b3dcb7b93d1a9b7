"""Ad-hoc SQL over the serving tables, with support for OLAP syntax and dashboard macros.

Spark parses and plans every statement. Only the few constructs it does not support are rewritten first.
"""

import re
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickframe.functions.times import EPOCH, to_micros, utc
from tickframe.operators.selection import ALL_TIME, Period, Symbols
from tickframe.schemas import SERVING_TABLES, TableSpec
from tickframe.session import session_settings
from tickframe.sources.serving import ServingTables

# OLAP dialect functions that Spark lacks. Dates are in UTC to match the partitions.
_SQL_FUNCTIONS = (
    "toDate(moment TIMESTAMP) RETURNS DATE RETURN date_from_unix_date(int(floor(unix_seconds(moment) / 86400)))",
    "toDateTime(moment TIMESTAMP) RETURNS TIMESTAMP RETURN timestamp_seconds(unix_seconds(moment))",
    "today() RETURNS DATE RETURN toDate(now())",
)

_QUOTED_OR_COMMENT_PATTERN = (
    r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|--[^\n]*|/\*.*?\*/"""
)
_KEY_COLUMNS_BY_TABLE = {spec.name: ", ".join(spec.key) for spec in SERVING_TABLES}
_TABLE_NAME_PATTERN = rf"(?:{'|'.join(_KEY_COLUMNS_BY_TABLE)})\b"


def _replace_unquoted(statement: str, pattern: str, template: str) -> str:
    """Replace every match of ``pattern`` outside quotes and comments."""

    def replace_match(match: re.Match) -> str:
        return match["verbatim"] or match.expand(template)

    return re.sub(
        rf"(?is)(?P<verbatim>{_QUOTED_OR_COMMENT_PATTERN})|{pattern}",
        replace_match,
        statement,
    )


def _timestamp_literal(timestamp: str | datetime) -> str:
    return f"timestamp_micros({to_micros(utc(timestamp) - EPOCH)})"


def _rewrite_any_last(statement: str) -> str:
    """Rewrite ``anyLast(column)`` as the last non-null value in key order, for simple single-table SELECTs only."""
    stripped_sql = re.sub(rf"(?s){_QUOTED_OR_COMMENT_PATTERN}", " ", statement).lower()
    tables = re.findall(rf"\b{_TABLE_NAME_PATTERN}", stripped_sql)
    if len(tables) != 1 or len(re.findall(r"\b(?:select|join)\b", stripped_sql)) != 1:
        return statement
    last_non_null = rf"max_by(\g<column>, CASE WHEN \g<column> IS NOT NULL THEN struct({_KEY_COLUMNS_BY_TABLE[tables[0]]}) END)"
    return _replace_unquoted(
        statement, r"\banyLast\s*\(\s*(?P<column>[\w.]+)\s*\)", last_non_null
    )


def to_spark_sql(
    statement: str, period: Period = ALL_TIME, now: str | datetime | None = None
) -> str:
    """Translate a statement to Spark SQL, assuming the views are already filtered to the selected symbols.

    The statement may qualify a serving table with any database name, and use ``count()``, ``anyLast`` and dashboard
    macros: ``$__fromTime``, ``$__toTime`` and ``$__timeFilter(column)`` for the period, and
    ``symbol IN (${symbol:sqlstring})`` for the symbol filter. ``now()`` and ``today()`` use ``now`` if provided.
    """
    start = _timestamp_literal(period.start or datetime.min)
    end = _timestamp_literal(period.end or datetime.max)
    now_literal = _timestamp_literal(now or datetime.now(UTC))
    rewrite_rules = {
        rf"\b\w+\.(?={_TABLE_NAME_PATTERN})": "",
        r"\bcount\s*\(\s*\)": "count(*)",
        r"\bnow\s*\(\s*\)": now_literal,
        r"\btoday\s*\(\s*\)": f"toDate({now_literal})",
        r"\$__fromTime\b": start,
        r"\$__toTime\b": end,
        r"\$__timeFilter\s*\(\s*(?P<column>[\w.]+)\s*\)": rf"(\g<column> BETWEEN {start} AND {end})",
        r"\bsymbol\s+IN\s*\(\s*\$\{symbol(?::sqlstring)?\}\s*\)": "symbol IS NOT NULL",
    }
    for pattern, template in rewrite_rules.items():
        statement = _replace_unquoted(statement, pattern, template)
    return _replace_unquoted(
        _rewrite_any_last(statement), r"\banyLast(?=\s*\()", "last"
    )


def register_views(
    spark: SparkSession,
    tables: ServingTables,
    period: Period = ALL_TIME,
    symbols: Symbols = None,
    specs: Sequence[TableSpec] = SERVING_TABLES,
) -> None:
    """Register the current snapshot of each serving table as a temporary view of the same name.

    Views are deduplicated by key whether or not the table has been compacted. ``period`` and ``symbols`` control
    partition pruning; a ``WHERE`` clause only skips row groups within the remaining partitions.
    """
    for spec in specs:
        tables.read(spec, period, symbols).createOrReplaceTempView(spec.name)
    for function in _SQL_FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {function}")


def run_sql(
    spark: SparkSession,
    tables: ServingTables,
    statement: str,
    period: Period = ALL_TIME,
    symbols: Symbols = None,
    now: str | datetime | None = None,
) -> DataFrame:
    """Run a SQL statement over the serving tables with ANSI mode off, so division by zero returns null."""
    referenced_specs = [
        spec for spec in SERVING_TABLES if spec.name in statement.lower()
    ]
    register_views(spark, tables, period, symbols, referenced_specs)
    with session_settings(spark, {"spark.sql.ansi.enabled": "false"}):
        return spark.sql(to_spark_sql(statement, period, now))
