"""Readers for the feed tables: Parquet as ``<folder>/<name>.parquet``, and CSV files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtline.functions import day_of
from courtline.sources.schemas import SCHEMAS

# Fields that stand for a missing value in a CSV file.
MISSING_WORDS = ["", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None"]

# What every value of a column must look like for the column to get a type; the first that fits wins.
TYPE_PATTERNS = {
    "bigint": r"\A(0|-?[1-9][0-9]*)\z",
    "double": r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z|\A[+-]?Infinity\z",
    "date": r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "timestamp": r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}.*\z",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema.

    Parquet resolves a declared schema by column name, so a feed whose columns
    arrive in another order still loads correctly; a declared column that the
    file lacks reads as null.
    """
    declared = schema or SCHEMAS[name]
    return spark.read.schema(declared).parquet(table_path(folder, name))


def data_state(spark: SparkSession, folder: str, tables: list[str]) -> tuple:
    """The rows, files and latest change of the tables: what was derived from them
    serves only while none of these differs."""
    state: list = []
    for name in tables:
        files = read_table(spark, folder, name).select("_metadata.file_path", "_metadata.file_modification_time")
        state += files.agg(F.count("*"), F.count_distinct("file_path"), F.max("file_modification_time")).first()
    return tuple(state)


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _typed(text: Column, kind: str) -> Column:
    return text if kind == "string" else day_of(text) if kind == "date" else text.try_cast(kind)


def infer_types(text: DataFrame) -> dict[str, str]:
    """The type of each column of ``text``, from all its values: the first in
    ``TYPE_PATTERNS`` that every value fits, else text. Numbers with leading zeros that
    are whole count as text, and so does a column without values. One pass."""

    def fits(column: Column, kind: str) -> Column:
        pattern = TYPE_PATTERNS[kind]
        good = column.rlike(pattern) & _typed(column, kind).isNotNull()
        if kind == "double":
            good = good & ~column.rlike(r"\A[+-]?0[0-9]+\z")
        return F.every(F.when(column.isNotNull(), good))  # nulls are passed over

    found = text.agg(*[F.struct(*[fits(_quoted(name), kind).alias(kind) for kind in TYPE_PATTERNS]).alias(f"c{k}")
                       for k, name in enumerate(text.columns)]).first()
    return {name: next((kind for kind in TYPE_PATTERNS if found[k][kind]), "string")
            for k, name in enumerate(text.columns)}


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             overrides: Mapping[str, str] | None = None) -> DataFrame:
    """Read a CSV file, or a folder of them, that starts with a header line.

    Quoted fields may hold commas, line breaks and doubled quotes, and text keeps its
    outer spaces. ``MISSING_WORDS`` read as null. With ``schema``, columns are matched to
    the header by name, and a column that the file lacks is null. Without it, types are
    inferred from all values, and ``overrides`` forces the type of named columns. A value
    that doesn't fit its type is null.

    As line breaks may be quoted, one task reads one file: deliver large sources as
    folders of files. In a file whose lines end in a carriage return and a line feed,
    such a pair inside a field reads as a line feed.
    """
    header = spark.read.text(path, lineSep="\n").first()
    line_end = {} if header and header[0].endswith("\r") else {"lineSep": "\n"}
    raw = spark.read.options(**line_end).csv(path, header=True, multiLine=True, quote='"', escape='"', inferSchema=False,
                                             ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    text = raw.select([F.when(~_quoted(name).isin(MISSING_WORDS), _quoted(name)).alias(name) for name in raw.columns])
    if schema is not None:
        return text.select([(_typed(_quoted(f.name), f.dataType.simpleString()) if f.name in text.columns
                             else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields])
    forced = dict(overrides or {})
    open_columns = [_quoted(name) for name in text.columns if name not in forced]
    kinds = (infer_types(text.select(open_columns)) if open_columns else {}) | forced
    return text.select([_typed(_quoted(name), kinds[name]).alias(name) for name in text.columns])
