"""Source schemas and table storage.

Sources are Parquet tables named after the delivering system
(``<root>/<name>.parquet``).  Derived tables are Parquet folders under an
output root (``<out>/<table>``); writing one replaces its previous version,
which is the full-refresh behaviour of every layer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CLAIM_COLUMNS = [
    ("claim_id", T.StringType()),
    ("bsn", T.StringType()),
    ("age", T.IntegerType()),
    ("gender", T.StringType()),
    ("education_level", T.StringType()),
    ("municipality", T.StringType()),
    ("province", T.StringType()),
    ("industry_sector", T.StringType()),
    ("job_title", T.StringType()),
    ("salary_before_unemployment", T.DecimalType(10, 2)),
    ("claim_start_date", T.DateType()),
    ("claim_end_date", T.DateType()),
    ("benefit_duration_weeks", T.IntegerType()),
    ("benefit_amount_weekly", T.DecimalType(8, 2)),
    ("reintegration_program", T.StringType()),
    ("job_found_date", T.DateType()),
    ("employer_before", T.StringType()),
    ("employer_after", T.StringType()),
    ("claim_reason", T.StringType()),
]

SOURCE_COLUMNS: dict[str, list[tuple[str, T.DataType]]] = {
    "ww_claims": CLAIM_COLUMNS,
    "employer_data": [
        ("employer_id", T.StringType()),
        ("employer_name", T.StringType()),
        ("kvk_number", T.StringType()),
        ("industry_sector", T.StringType()),
        ("province", T.StringType()),
        ("municipality", T.StringType()),
        ("employee_count", T.IntegerType()),
        ("annual_layoffs_2024", T.IntegerType()),
        ("reintegration_partnerships", T.StringType()),
    ],
    "personal_client_data": [
        ("id", T.LongType()),
        ("age", T.IntegerType()),
        ("gender", T.StringType()),
        ("education_level", T.StringType()),
        ("region", T.StringType()),
        ("industry", T.StringType()),
        ("years_experience", T.IntegerType()),
        ("last_employer", T.StringType()),
    ],
    "benefit_data": [
        ("client_id", T.LongType()),
        ("benefit_type", T.StringType()),
        ("start_date", T.DateType()),
        ("end_date", T.DateType()),
        ("duration_months", T.IntegerType()),
        ("transition_to_work", T.StringType()),
        ("benefit_amount", T.DecimalType(10, 2)),
        ("region", T.StringType()),
    ],
    "ww_claim_changes": [
        ("change_id", T.LongType()),
        ("op", T.StringType()),
        ("changed_at", T.TimestampType()),
        ("received_at", T.TimestampType()),
    ]
    + CLAIM_COLUMNS,
    "client_profile_updates": [
        ("update_id", T.LongType()),
        ("client_id", T.LongType()),
        ("effective_date", T.DateType()),
        ("recorded_at", T.TimestampType()),
        ("region", T.StringType()),
        ("industry", T.StringType()),
        ("education_level", T.StringType()),
        ("years_experience", T.IntegerType()),
        ("last_employer", T.StringType()),
    ],
    "economic_indicators": [
        ("figure_id", T.LongType()),
        ("province", T.StringType()),
        ("municipality", T.StringType()),
        ("period", T.DateType()),
        ("regional_output", T.DecimalType(12, 2)),
        ("inflation_pct", T.DecimalType(5, 2)),
        ("job_vacancies", T.IntegerType()),
    ],
    "ww_claims_csv": [
        ("file_name", T.StringType()),
        ("line_number", T.LongType()),
        ("line", T.StringType()),
    ],
}


def source_schema(name: str) -> T.StructType:
    """The declared schema of a source table; every field is nullable."""
    return T.StructType([T.StructField(n, t, True) for n, t in SOURCE_COLUMNS[name]])


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a source table with its declared column order and types.

    The casts are no-ops for correctly typed files and make a mistyped
    delivery fail instead of silently changing meaning.
    """
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    actual = {f.name: f.dataType for f in df.schema.fields}
    if all(actual.get(n) == t for n, t in SOURCE_COLUMNS[name]):
        return df.select([n for n, _ in SOURCE_COLUMNS[name]])
    return df.select([df[n].cast(t).alias(n) for n, t in SOURCE_COLUMNS[name]])


def table_path(out_root: str, name: str) -> str:
    return f"{out_root.rstrip('/')}/{name}"


def write_table(df: DataFrame, out_root: str, name: str) -> str:
    """Replace the stored table ``name`` under ``out_root`` with ``df``."""
    path = table_path(out_root, name)
    df.write.mode("overwrite").parquet(path)
    return path


def read_table(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    """Scan a stored derived table."""
    return spark.read.parquet(table_path(out_root, name))


def read_csv_source(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load headered CSV files with ISO dates and empty fields, quoted or not, as NULL.

    Fields may hold commas, doubled quotes, line breaks and edge spaces inside
    quotes.  A file is read by one task, since a line break need not end a record;
    large deliveries should come in many files.  Malformed records fail the read
    rather than turning into NULLs.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("multiLine", True)
        .option("escape", '"')
        .csv(path)
    )


def read_csv_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A source table delivered as a folder of headered CSV files, ``<root>/<name>``."""
    return read_csv_source(spark, f"{root.rstrip('/')}/{name}", source_schema(name))
