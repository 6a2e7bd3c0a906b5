"""Read and write output tables, with full or per-date partition overwrites on rerun."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import collect_set, lit
from pyspark.sql.types import StructType

from gatetally.storage import files
from gatetally.storage.scratch import materialize_with_metrics, staging_folder

# CSV options that round-trip strings, including surrounding whitespace, commas, quotes and line breaks.
_CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _get_format_options(file_format: str) -> dict:
    return _CSV_OPTIONS if file_format == "csv" else {}


def _build_overwrite_writer(
    df: DataFrame, file_format: str, overwrite_mode: str = "static"
) -> DataFrameWriter:
    writer = df.write.format(file_format).mode("overwrite")
    return writer.options(
        partitionOverwriteMode=overwrite_mode, **_get_format_options(file_format)
    )


def read_table(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read a table written by this module, with its columns in ``schema`` order.

    CSV has no unambiguous null marker, so empty CSV string fields are read as empty strings.
    """
    df = (
        spark.read.format(file_format)
        .options(**_get_format_options(file_format))
        .schema(schema)
        .load(path)
    )
    return (df.fillna("") if file_format == "csv" else df).select(*schema.names)


def overwrite_table(
    df: DataFrame, path: str, by_date: str | None = None, file_format: str = "parquet"
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df``, optionally partitioned on ``by_date``, and read it back."""
    if by_date is None:
        _build_overwrite_writer(df, file_format).save(path)
    else:
        # Rebalance so that small date partitions get one file and large ones are split into several.
        _build_overwrite_writer(df.hint("rebalance", by_date), file_format).partitionBy(
            by_date
        ).save(path)
    return read_table(df.sparkSession, path, df.schema, file_format)


def swap_table(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Like :func:`overwrite_table`, but for a single-file summary whose existing data must survive a failed write.

    The new file is written to a staging directory and replaces the old one only once it is complete.

    Raises:
        FileExistsError: if the existing table has multiple data files, which cannot be swapped atomically.
    """
    spark = df.sparkSession
    existing_files = _list_data_files(spark, path)
    if len(existing_files) > 1:
        raise FileExistsError(f"{path} holds a table of several files")
    with staging_folder(spark, path) as staging_dir:
        df.coalesce(1).write.format(file_format).options(
            **_get_format_options(file_format)
        ).save(staging_dir)
        (staged_file,) = _list_data_files(spark, staging_dir)
        files.replace_file(
            spark,
            f"{staging_dir}/{staged_file}",
            f"{path}/{existing_files[0] if existing_files else staged_file}",
        )
    return read_table(spark, path, df.schema, file_format)


def _list_data_files(spark: SparkSession, path: str) -> list[str]:
    return [
        name for name in files.list_child_names(spark, path) if name.startswith("part-")
    ]


def overwrite_date_partitions(
    df: DataFrame,
    path: str,
    by_date: str,
    dates: Iterable[date] = (),
    file_format: str = "parquet",
) -> None:
    """Overwrite the date partitions present in ``df``, leaving other partitions unchanged.

    Partitions listed in ``dates`` are overwritten even if ``df`` has no rows for them, so a rerun clears stale data.
    """
    dates_to_clear = set(dates).intersection(
        list_partition_dates(df.sparkSession, path, by_date)
    )
    if dates_to_clear:
        df, metrics = materialize_with_metrics(
            df, "dated-rows", dates=collect_set(by_date)
        )
        dates_to_clear.difference_update(metrics["dates"])
    _build_overwrite_writer(
        df.hint("rebalance", by_date), file_format, "dynamic"
    ).partitionBy(by_date).save(path)
    for day in sorted(dates_to_clear):
        _build_overwrite_writer(df.drop(by_date).filter(lit(False)), file_format).save(
            f"{path}/{by_date}={day}"
        )


def list_partition_dates(spark: SparkSession, path: str, by_date: str) -> list[date]:
    """List the dates that have a partition directory in the table at ``path``."""
    prefix = f"{by_date}="
    names = files.list_child_names(spark, path)
    return [
        date.fromisoformat(name.removeprefix(prefix))
        for name in names
        if name.startswith(prefix)
    ]
