"""Load conformed export rows into tables. Reloading a sheet replaces its rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, size

from gatetally.sinks.tables import overwrite_table
from gatetally.sources.sheets import with_missing_columns
from gatetally.storage.store import Store, Table

LOAD_LOG = Table(
    "load_log",
    "sheet_id bigint, feed string, source_file string, headers array<string>, missing_columns array<string>, "
    "load_no int",
    key=("sheet_id",),
)


def load_sheets(sheets: DataFrame, conformed: DataFrame, folder: str) -> DataFrame:
    """Store the ``conformed`` rows of ``sheets`` and return the current rows of all sheets in ``folder``.

    The rows table is append-only. The load log records each sheet's active load, so updating one log row replaces a
    sheet of any size, and also hides the old rows of a sheet that is now invalid or empty. Sheets whose latest
    load was rejected are listed in ``<folder>/quarantine`` with their ``missing_columns``.
    """
    store = Store(sheets.sparkSession, folder)
    rows_table = Table("rows", f"{conformed.schema.toNullable().toDDL()}, load_no int")
    load_no = lit(len(store.applied))
    with store.commit("sheets") as commit:
        commit.add(rows_table, conformed.withColumn("load_no", load_no))
        commit.add(
            LOAD_LOG, with_missing_columns(sheets).withColumn("load_no", load_no)
        )
    load_log = store.read(LOAD_LOG)
    overwrite_table(
        load_log.filter(size("missing_columns") > 0).drop("load_no"),
        f"{folder}/quarantine",
    )
    return (
        store.read(rows_table)
        .join(load_log, ["sheet_id", "load_no"], "left_semi")
        .drop("load_no")
    )
