"""Company tables as CSV snapshots: the exchange format of the directory.

A snapshot is a folder of CSV part files written in parallel.  Each part
has its own header (UTF-8, a byte-order mark before the first name), values
are quoted only where they hold a comma, quote or line break, empty strings
are empty fields and whitespace is never trimmed, so a snapshot reads back
exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from bizdir.schema import CSV_HEADERS, RECORD_COLUMNS

BOM = "\ufeff"
# Cells read back as empty, as the usual spreadsheet tools mark a missing value.
NA_VALUES = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


def write_csv(df: DataFrame, path: str, headers: dict[str, str] | None = None) -> None:
    """Replace the snapshot at ``path`` with the rows of ``df``.

    ``headers`` renames columns in the header (for example to the directory's
    own Vietnamese names); the column order is that of ``df``."""
    names = [headers.get(c, c) if headers else c for c in df.columns]
    names[0] = BOM + names[0]
    out = df.select(*[F.col(c).alias(n) for c, n in zip(df.columns, names)])
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv(
    spark: SparkSession,
    path: str,
    columns: list[str] = RECORD_COLUMNS,
    headers: dict[str, str] = CSV_HEADERS,
    na_values: list[str] = NA_VALUES,
) -> DataFrame:
    """Read a company CSV by its header: all strings, missing cells and the
    ``na_values`` markers as '', columns bound by name (either our names or
    the ``headers`` names).  An absent snapshot gives no rows."""
    try:
        raw = _reader(spark).csv(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in columns))
    return raw.select(*_bound(raw, columns, headers, na_values))


def _reader(spark: SparkSession) -> DataFrameReader:
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("inferSchema", False)
    )


def _bound(raw: DataFrame, columns: list[str], headers: dict[str, str], na_values: list[str]) -> list[Column]:
    """``columns`` of a CSV read with its own header names."""
    reverse = {v: k for k, v in headers.items()}
    found = {reverse.get(name.lstrip(BOM), name.lstrip(BOM)): name for name in raw.columns}
    cols = []
    for c in columns:
        if c in found:
            v = F.col(f"`{found[c]}`")
            cols.append(
                F.when(v.isNull() | v.isin(na_values), F.lit("")).otherwise(v).alias(c)
            )
        else:
            cols.append(F.lit("").alias(c))
    return cols


def scan_csv(
    spark: SparkSession,
    path: str,
    columns: list[str] = RECORD_COLUMNS,
    headers: dict[str, str] = CSV_HEADERS,
    na_values: list[str] = NA_VALUES,
) -> tuple[DataFrame, DataFrame]:
    """(intact rows, broken rows) of a company CSV that may be damaged.

    A row is intact if it has as many cells as the header.  Intact rows read as in
    ``read_csv``, with ``place``, their order in the files.  Broken ones come as found
    (``record``) with the ``file`` and a ``reason``: an open quote, too few or too many
    cells.  An open quote takes in all that follows it in its file."""
    names = _reader(spark).csv(path).columns
    typed = StructType([StructField(name, StringType()) for name in [*names, "_broken"]])
    rows = (
        _reader(spark)
        .schema(typed)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_broken")
        .option("columnPruning", False)  # else only the cells a query asks for are counted
        .option("nullValue", "\x00")  # so that only absent cells are NULL
        .option("emptyValue", "")
        .csv(path)
    )
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("row"))
    rows = rows.select("*", place.alias("place"))
    intact = rows.where("_broken IS NULL").drop("_broken")
    quotes = F.length("_broken") - F.length(F.replace("_broken", F.lit('"'), F.lit("")))
    reason = (
        F.when(quotes % 2 == 1, "open quote").when(F.col(f"`{names[-1]}`").isNull(), "too few cells").otherwise("too many cells")
    )
    broken = rows.where("_broken IS NOT NULL").select(
        F.col("place.file").alias("file"), F.col("_broken").alias("record"), reason.alias("reason")
    )
    return intact.select(*_bound(intact, columns, headers, na_values), "place"), broken
