"""Parse delivered claim files from their raw lines.

Claim files arrive as text: a header line, then one record per line, with
commas between fields, double quotes around fields that contain commas,
quotes or edge spaces (a quote inside is doubled), and an empty field, quoted
or not, for NULL.  Files from some systems start with a byte-order mark or end lines
with a carriage return.

Parsing is a projection over lines, all in built-in expressions: strip the
mark and the carriage return, split on commas outside quotes, unquote, then
validate and cast each field.  A record is valid only when it has exactly
the 19 claim fields and every typed field parses; every other non-empty,
non-header line goes to quarantine with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from returnflow.sources.tables import CLAIM_COLUMNS

INTEGER = r"^-?[0-9]+$"
DECIMAL_2 = r"^-?[0-9]+(\.[0-9]{1,2})?$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

VALID = "valid"
QUARANTINED = "quarantined"


def _clean(line: Column) -> Column:
    no_bom = F.regexp_replace(line, "^\ufeff", "")
    return F.regexp_replace(no_bom, "\r$", "")


def _fields(text: Column) -> Column:
    """The raw fields: ``text`` split at commas outside double quotes.

    Between quote signs, every second stretch is inside a field.  Commas in the
    others become line breaks, which a line cannot hold, and the line is split
    at those, so the work is linear in its length.
    """
    stretches = F.transform(
        F.split(text, '"', -1), lambda s, i: F.when(i % 2 == 0, F.replace(s, F.lit(","), F.lit("\n"))).otherwise(s)
    )
    return F.split(F.array_join(stretches, '"'), "\n", -1)


def parse_claim_lines(lines: DataFrame) -> DataFrame:
    """Classify and parse raw lines (``file_name``, ``line_number``, ``line``).

    Returns one row per non-empty, non-header line with ``status`` (valid or
    quarantined), ``reason`` (NULL when valid), the raw ``line`` and the 19
    typed claim columns (NULL when quarantined).
    """
    text = _clean(F.col("line"))
    staged = lines.select(
        "file_name", "line_number", "line", text.alias("_text")
    ).where((F.col("line_number") != 1) & (F.col("_text") != ""))
    staged = staged.withColumn("_raw", _fields(F.col("_text")))
    fields = F.transform(
        F.col("_raw"),
        lambda f: F.nullif(
            F.when(f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
                   F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')).otherwise(f),
            F.lit("")),
    )
    staged = staged.withColumn("_f", fields)

    quotes = F.length("_text") - F.length(F.replace(F.col("_text"), F.lit('"'), F.lit("")))
    problems = [
        F.when(quotes % 2 == 1, F.lit("unclosed_quote")),
        F.when(F.size("_raw") != len(CLAIM_COLUMNS), F.concat(F.lit("field_count:"), F.size("_raw").cast("string"))),
    ]
    typed: list[Column] = []
    for i, (name, dtype) in enumerate(CLAIM_COLUMNS):
        value = F.get("_f", F.lit(i))
        if isinstance(dtype, T.IntegerType):
            ok = value.rlike(INTEGER) & value.try_cast(T.IntegerType()).isNotNull()
            parsed = value.try_cast(T.IntegerType())
        elif isinstance(dtype, T.DecimalType):
            ok = value.rlike(DECIMAL_2) & value.try_cast(dtype).isNotNull()
            parsed = value.try_cast(dtype)
        elif isinstance(dtype, T.DateType):
            ok = value.rlike(ISO_DATE) & F.try_to_date(value, "yyyy-MM-dd").isNotNull()
            parsed = F.try_to_date(value, "yyyy-MM-dd")
        else:
            ok = F.lit(True)
            parsed = value
        if not isinstance(dtype, T.StringType):
            problems.append(F.when(value.isNotNull() & ~F.coalesce(ok, F.lit(False)), F.lit(f"bad_{name}")))
        typed.append(parsed.alias(name))

    reason = F.concat_ws(";", *problems)
    staged = staged.withColumn("_reason", F.when(reason != "", reason))
    valid = F.col("_reason").isNull()
    return staged.select(
        "file_name",
        "line_number",
        F.when(valid, F.lit(VALID)).otherwise(F.lit(QUARANTINED)).alias("status"),
        F.col("_reason").alias("reason"),
        "line",
        *[F.when(valid, t).alias(n) for t, (n, _) in zip(typed, CLAIM_COLUMNS)],
    )


def valid_claims(parsed: DataFrame) -> DataFrame:
    """The typed claim rows of parsed lines, with their file and line number."""
    names = [n for n, _ in CLAIM_COLUMNS]
    return parsed.where(F.col("status") == VALID).select(*names, "file_name", "line_number")


def quarantine(parsed: DataFrame) -> DataFrame:
    """The rejected lines with file name, line number, raw text and reason."""
    return parsed.where(F.col("status") == QUARANTINED).select("file_name", "line_number", "line", "reason")
