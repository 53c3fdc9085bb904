"""CSV and JSON sources and sinks.

Text keeps its exact content: writers and readers do not trim blanks, empty
fields are nulls and empty strings stay quoted. Outputs are Spark folders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Text tokens read as missing values in a raw feed, besides the empty field.
NULL_TOKENS = ("NA", "null", "NaN")

# Quotes inside quoted text are doubled, and a backslash is a character like any other.
_EXACT_TEXT = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "quote": '"', "escape": '"'}
# On read, only an unquoted empty field is null; a quoted "" stays an empty string.
# The null marker is a control character that text fields do not contain.
_READ_TEXT = {**_EXACT_TEXT, "nullValue": "\u0000"}
#: Rows in one CSV file.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Replace ``path`` with a headed CSV: no index column, ISO dates, UTC offsets and microseconds in times, exact text.

    A file with line breaks inside text is read by one task, so files are kept small. Files with ``compression``, such as
    gzip, take less disk and are read like plain ones.
    """
    (df.write.mode("overwrite").options(header="true", dateFormat="yyyy-MM-dd", timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                                         maxRecordsPerFile=ROWS_PER_FILE, compression=compression, **_EXACT_TEXT)
     .csv(path))


def read_text_csv(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Read a headed CSV with every column as text, exactly as written.

    With ``line_breaks`` quoted text may hold line breaks, and each file is read by one task. Without it a large
    file is split over many tasks, which is right for files whose text has none.
    """
    return spark.read.options(header="true", inferSchema="false", multiLine=line_breaks, **_READ_TEXT).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, line_breaks: bool = True) -> DataFrame:
    """Read a headed CSV and cast its columns to ``schema`` by name, not by position.

    Casts are strict: a value that does not fit its declared type fails the read.
    Without a schema the types are inferred from the data (an extra pass).
    """
    if schema is None:
        return spark.read.options(header="true", inferSchema="true", multiLine=line_breaks, **_READ_TEXT).csv(path)
    text = read_text_csv(spark, path, line_breaks)
    missing = [f.name for f in schema.fields if f.name not in text.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    return text.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw_csv(spark: SparkSession, path: str, types: dict[str, T.DataType] | None = None,
                 null_tokens: Sequence[str] = NULL_TOKENS, line_breaks: bool = True) -> DataFrame:
    """Load a dirty CSV: all columns kept, tokens in ``null_tokens`` as null, then
    the columns in ``types`` cast leniently (``try_cast``) and the rest left as text."""
    text = read_text_csv(spark, path, line_breaks)
    types = types or {}
    cols = []
    for name in text.columns:
        c = F.when(~F.col(name).isin(*null_tokens), F.col(name))
        cols.append((c.try_cast(types[name]) if name in types else c).alias(name))
    return text.select(*cols)


def write_json_object(report: DataFrame, path: str) -> None:
    """Replace ``path`` with a single JSON object made of the report's one row."""
    report.coalesce(1).write.mode("overwrite").json(path)


def read_json_object(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.option("multiLine", "false")
    return (reader.schema(schema) if schema else reader).json(path)
