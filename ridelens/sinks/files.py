"""File and catalog-table sinks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ridelens.sources.files import CSV_DATE_FORMAT, CSV_TIMESTAMP_FORMAT, read_csv


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a CSV folder with one header line per part file.

    Values are written as they are: leading and trailing blanks are kept, dates are
    ``yyyy-MM-dd``, timestamps keep microseconds, NULL is an empty field and the empty
    string is ``""``.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", CSV_DATE_FORMAT)
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .csv(path)
    )


def replace_parquet(
    df: DataFrame, path: str, schema: T.StructType, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace the visible contents of the output at ``path`` with ``df`` (a new committed
    version; earlier versions stay on storage) and return it read back with ``schema``."""
    from ridelens.sinks.versioned import publish, version_path

    version = publish(df, path, partition_by=partition_by)
    return df.sparkSession.read.schema(schema).parquet(version_path(path, version))


class OutputExistsError(FileExistsError):
    """Raised when an export is asked to write to a folder that already holds something."""


def export_parquet(df: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Write ``df`` as a plain Parquet folder at ``path`` and return it read back with ``schema``.

    Any Parquet reader can read the folder.  An existing folder is never changed or removed: it
    raises ``OutputExistsError``.
    """
    with _new_output(path):
        df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def export_csv_folder(df: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """``export_parquet`` for a CSV folder with a header line (see ``write_csv``)."""
    with _new_output(path):
        write_csv(df, path)
    return read_csv(df.sparkSession, path, schema)


@contextmanager
def _new_output(path: str) -> Iterator[None]:
    try:
        yield
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_ALREADY_EXISTS":
            raise
        raise OutputExistsError(f"{path} exists; export to a new folder, or remove that one first") from exc


class TableExistsError(RuntimeError):
    """Raised when a table that a job must create already exists."""


def create_table_as(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as the new catalog table ``name`` and return the table.

    Never replaces or appends: an existing table of that name raises
    ``TableExistsError`` and is left untouched.
    """
    if spark.catalog.tableExists(name):
        raise TableExistsError(f"table {name} already exists")
    try:
        df.write.mode("errorifexists").format("parquet").saveAsTable(name)
    except AnalysisException as exc:
        if exc.getCondition() not in ("TABLE_OR_VIEW_ALREADY_EXISTS", "LOCATION_ALREADY_EXISTS"):
            raise
        raise TableExistsError(f"table {name} could not be created: {exc}") from exc
    return spark.table(name)
