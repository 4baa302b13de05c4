"""Landing zone: folders of headered CSV files, one file per table, feed and month.

Files are named `<table>_<...>.csv`; the table is the name's prefix before
the first underscore. Every value is read as text, nothing is trimmed, and a
line with more fields than its header keeps the whole line in
`_rescued_data` instead of failing the load.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innsight.session import ship_by_value
from innsight.tables import BUSINESS_COLUMNS, RESCUE_COLUMN

ship_by_value(__name__)

CSV_GLOB = "*.csv"


def discover_landing_files(spark: SparkSession, landing: str) -> DataFrame:
    """(path, file_name, table_name) for every `.csv` file under `landing`, recursively.

    Only file listings are read: the binary-file source does not open a file
    unless its content column is selected.
    """
    return with_table_name(_listed(spark, landing).select("path"))


def _listed(spark: SparkSession, landing: str) -> DataFrame:
    reader = spark.read.format("binaryFile").option("pathGlobFilter", CSV_GLOB).option("recursiveFileLookup", "true")
    return reader.load(landing)


def with_table_name(files: DataFrame) -> DataFrame:
    """(path, file_name, table_name) for the file paths in column `path`."""
    file_name = F.regexp_extract("path", r"([^/]*)$", 1)
    stem = F.regexp_replace(file_name, r"\.csv$", "")
    return files.select(
        "path",
        file_name.alias("file_name"),
        F.regexp_extract(stem, r"^([^_]*)", 1).alias("table_name"),
    )


def _local_or_uri(path: str):
    import pyarrow.fs as pafs

    if path.startswith("file:"):
        local = path[len("file:") :]
        while local.startswith("//"):
            local = local[1:]
        return pafs.LocalFileSystem(), local
    return pafs.FileSystem.from_uri(path)


def _first_lines(batches):
    for pdf in batches:
        headers = []
        for path in pdf["path"]:
            fs, p = _local_or_uri(path)
            with fs.open_input_stream(p) as stream:
                head = b""
                while b"\n" not in head:
                    chunk = stream.read(4096)
                    if not chunk:
                        break
                    head += chunk
            headers.append(head.split(b"\n", 1)[0].decode("utf-8-sig").rstrip("\r"))
        yield pd.DataFrame({"path": pdf["path"], "header": headers})


def read_headers(files: DataFrame) -> DataFrame:
    """(path, header) with the first line of every listed file that has one, read on the executors."""
    return files.select("path").mapInPandas(_first_lines, "path string, header string").filter("header != ''")


def _string_schema(columns: Sequence[str]) -> T.StructType:
    return T.StructType(
        [T.StructField(c, T.StringType(), True) for c in columns]
        + [T.StructField(RESCUE_COLUMN, T.StringType(), True)]
    )


def read_csv_as_text(
    spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str], names: str = CSV_GLOB
) -> DataFrame:
    """Read headered CSV files whose header is exactly `columns`, every value as text.

    `paths` are files or folders; of a folder, the files matching `names` are
    read, subfolders included. A line with surplus fields is kept, and their
    text lands in `_rescued_data`. Adds `source_file` (the file's name) and
    `landed_at` (the file's modification time, as local time).
    """
    reader = (
        spark.read.schema(_string_schema(columns))
        .option("header", "true")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", RESCUE_COLUMN)
        .option("multiLine", "true")
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("pathGlobFilter", names)
        .option("recursiveFileLookup", "true")
    )
    df = reader.csv(paths if isinstance(paths, str) else list(paths))
    line = F.col(RESCUE_COLUMN)
    fields = expected_fields(len(columns))
    return df.select(
        *columns,
        F.when(line.rlike(fields), F.regexp_replace(line, fields, "")).alias(RESCUE_COLUMN),
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
    )


def expected_fields(n: int) -> str:
    """Pattern of a line's first n fields, each with the comma behind it; a line with no surplus field has no match.

    A field that starts with a quote ends after its closing quote only. Every
    repetition is possessive, so that no field is tried a second way: lines
    are matched in linear time, and quoted commas never part a field.
    """
    quoted = r'\s*+"[^"]*+(?:""[^"]*+)*+"[^,]*+'
    plain = r'(?!\s*+")[^,]*+'
    return rf"^(?:(?:{quoted}|{plain}),){{{n}}}+"


def split_header(header: str) -> list[str]:
    """Column names of a CSV header line (plain comma-separated names)."""
    return [c.strip().strip('"') for c in header.split(",")]


def scan_landing_csv(
    spark: SparkSession, landing: str, table: str, expected: Sequence[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read every landing file of `table`, subfolders included, binding columns by header name.

    Files with the expected header are read as a folder; only the paths of
    the others pass through the Spark driver. See `read_landing_files` for
    what is returned.
    """
    expected = list(expected or BUSINESS_COLUMNS[table])
    files = _listed(spark, landing).select("path", F.col("_metadata.file_path").alias("uri"))
    named = with_table_name(files).filter(F.col("table_name") == table)
    other = read_headers(named).filter(F.col("header") != ",".join(expected))
    groups = other.join(files, "path").groupBy("header").agg(F.collect_list(F.struct("path", "uri")).alias("files")).collect()
    usual = read_csv_as_text(spark, landing, expected, f"{{{table}_*,{table}}}.csv")
    if groups:
        # A condition on the file's path is applied while files are listed, so these are not opened here.
        usual = usual.filter(~F.col("_metadata.file_path").isin([f.uri for g in groups for f in g.files]))
    parts = [(expected, usual)]
    for group in groups:
        columns = split_header(group.header)
        parts.append((columns, read_csv_as_text(spark, sorted(f.path for f in group.files), columns)))
    return _united(parts, expected), other


def read_landing_files(
    files: DataFrame, table: str, expected: Sequence[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read the listed landing files (column `path`) of `table`, binding columns by header name.

    Files are grouped by their header line; each group is read with its own
    column order and united by name, so a file whose header lists the same
    columns in another order lands in the right columns, and a column a file
    lacks is NULL. Columns beyond the expected ones are kept behind them.
    Returns the rows (columns, `_rescued_data`, `source_file`, `landed_at`) and a report of
    files whose header differs from the expected one (path, header).

    All paths pass through the Spark driver, so list a bounded number of files, such as a micro-batch.
    """
    expected = list(expected or BUSINESS_COLUMNS[table])
    headers = read_headers(files)
    parts = []
    for row in headers.groupBy("header").agg(F.collect_list("path").alias("paths")).collect():
        columns = split_header(row["header"])
        parts.append((columns, read_csv_as_text(files.sparkSession, sorted(row["paths"]), columns)))
    if not parts:
        nothing = files.sparkSession.createDataFrame([], _string_schema(expected))
        lineage = F.lit(None).cast("string").alias("source_file"), F.lit(None).cast("timestamp_ntz").alias("landed_at")
        parts.append((expected, nothing.select("*", *lineage)))
    return _united(parts, expected), headers.filter(F.col("header") != ",".join(expected))


def _united(parts: list[tuple[list[str], DataFrame]], expected: Sequence[str]) -> DataFrame:
    """Rows of files with different headers under the expected columns, then all others."""
    extra = sorted({c for columns, _ in parts for c in columns} - {*expected})
    united = None
    for columns, rows in parts:
        bound = [(F.col(c) if c in columns else F.lit(None).cast("string")).alias(c) for c in [*expected, *extra]]
        part = rows.select(*bound, RESCUE_COLUMN, "source_file", "landed_at")
        united = part if united is None else united.unionByName(part)
    return united


def new_columns(other_headers: DataFrame, table: str, expected: Sequence[str] | None = None) -> DataFrame:
    """(table_name, column_name, source_file) for every header column of `table` that is not expected.

    `other_headers` is the report of files with another header than expected.
    """
    names = F.transform(F.split("header", ","), lambda c: F.btrim(F.btrim(c), F.lit('"')))
    found = with_table_name(other_headers.select("path")).join(other_headers, "path")
    return found.select(
        F.lit(table).alias("table_name"), F.explode(names).alias("column_name"), F.col("file_name").alias("source_file")
    ).filter(~F.col("column_name").isin(list(expected or BUSINESS_COLUMNS[table])))


def rescued_lines(bronze: DataFrame, key: str) -> DataFrame:
    """Quarantine list: (key, source_file, _rescued_data) of lines that did not fit the header."""
    return bronze.filter(F.col(RESCUE_COLUMN).isNotNull()).select(key, "source_file", RESCUE_COLUMN)
