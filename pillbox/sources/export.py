"""File sinks of the catalogue: CSV, JSON Lines, XML and nested detail JSON.

Each writer writes part files into a folder of its own with Spark's
committers (a folder is complete once ``_SUCCESS`` is there) and can read
its output back with the declared schema, which is how round trips are
checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pillbox.functions.text import normalise_text, strip_ws


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def normalised_for_csv(df: DataFrame) -> DataFrame:
    """Text columns export-ready: no NULLs, single spaces, trimmed."""
    return df.withColumns({c: normalise_text(F.col(c)) for c in _string_columns(df)})


def trimmed_strings(df: DataFrame) -> DataFrame:
    """String values lose leading and trailing white space; inner spacing stays."""
    return df.withColumns({c: strip_ws(F.col(c)) for c in _string_columns(df)})


CSV_OPTIONS = {"header": "true", "escape": '"', "quoteAll": "false", "emptyValue": '""',
               "encoding": "UTF-8"}


def write_csv(df: DataFrame, path: str, normalise: bool = True) -> bool:
    """UTF-8 CSV with a header line. An empty table is skipped (returns False)."""
    if df.isEmpty():
        return False
    out = normalised_for_csv(df) if normalise else df
    out.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return True


def read_csv_text(spark: SparkSession, path: str, columns) -> DataFrame:
    """Read an exported CSV back with every column as text."""
    schema = ", ".join(f"`{c}` STRING" for c in columns)
    return spark.read.schema(schema).options(header="true", escape='"', multiLine="true", emptyValue="",
                                             nullValue="\u0000", encoding="UTF-8").csv(path)


def write_json_lines(df: DataFrame, path: str, trim: bool = True) -> bool:
    """JSON Lines without NULL fields; strings trimmed. An empty table is skipped."""
    if df.isEmpty():
        return False
    out = trimmed_strings(df) if trim else df
    out.write.mode("errorifexists").option("ignoreNullFields", "true") \
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)
    return True


def write_xml(df: DataFrame, path: str, root_tag: str, row_tag: str) -> None:
    """XML with an explicit root and row tag; one child per non-NULL column.
    Text is escaped, not cleaned. An empty table is written with an empty root."""
    if df.isEmpty():
        df.sparkSession.range(1).select(F.lit(f"<{root_tag}></{root_tag}>")).write.mode("errorifexists").text(path)
        return
    df.write.mode("errorifexists").format("xml").options(
        rootTag=root_tag, rowTag=row_tag, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    ).save(path)


def read_xml(spark: SparkSession, path: str, row_tag: str, schema: str) -> DataFrame:
    return spark.read.format("xml").schema(schema).options(
        rowTag=row_tag, ignoreSurroundingSpaces="false", nullValue="\u0000null\u0000",
    ).load(path)


def write_details(df: DataFrame, path: str) -> None:
    """Nested detail records as JSON Lines: arrays, related-product objects
    and the JSON-LD text kept as they are."""
    df.write.mode("errorifexists").option("ignoreNullFields", "true").json(path)
