"""A persistent account mapping, updated incrementally from a change log of corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit

from gatetally.operators.history import MAPPING_COLUMNS, get_latest_corrections
from gatetally.operators.joins import null_safe_join
from gatetally.sources.tables import get_schema_ddl
from gatetally.storage.store import Store, Table

# Removed accounts are kept as tombstones, so an older, late-arriving correction cannot restore them.
ACCOUNTS = Table("accounts", get_schema_ddl("hierarchy_updates"))
QUARANTINE = Table("quarantine", get_schema_ddl("hierarchy_updates"), key=("row_no",))


class StoredMapping:
    """An account mapping stored in one folder. Merges are idempotent and accept partial logs in any order."""

    def __init__(self, spark: SparkSession, folder: str):
        self._store = Store(spark, folder)

    def current(self) -> DataFrame:
        """Return the current mapping. ``updated_at`` is each row's last correction time, or null if never corrected."""
        active_accounts = self._store.read(ACCOUNTS).filter(~col("removed"))
        return active_accounts.select(
            "code", *MAPPING_COLUMNS, col("received_at").alias("updated_at")
        )

    def quarantine(self) -> DataFrame:
        """Return the corrections quarantined for having a null account code."""
        return self._store.read(QUARANTINE)

    def initialize(self, hierarchy: DataFrame) -> None:
        """Seed the mapping from ``hierarchy``, unless one is already stored."""
        if not self._store.applied:
            defaults = {
                "row_no": lit(None),
                "received_at": lit(None),
                "removed": lit(False),
            }
            with self._store.commit("hierarchy") as commit:
                commit.replace(ACCOUNTS, hierarchy.withColumns(defaults))

    def merge(self, updates: DataFrame) -> None:
        """Upsert each account's latest correction, unless a newer one is already stored."""
        stored = self._store.read(ACCOUNTS)
        was_corrected = isnotnull("received_at")
        corrected = get_latest_corrections(
            stored.filter(was_corrected).unionByName(updates)
        )
        uncorrected = null_safe_join(
            stored.filter(~was_corrected),
            corrected.select("code"),
            ["code"],
            "left_anti",
        )
        with self._store.commit("corrections") as commit:
            commit.replace(ACCOUNTS, uncorrected.unionByName(corrected))
            commit.add(QUARANTINE, updates.filter(isnull("code")))
