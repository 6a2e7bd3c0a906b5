"""Account mapping jobs: upserts, version history and account networks."""

from pyspark.sql import DataFrame, SparkSession

from gatetally.incremental.mapping import StoredMapping
from gatetally.operators import history, networks
from gatetally.sinks.tables import overwrite_table
from gatetally.sources.tables import Tables
from gatetally.storage.scratch import resolve_output_dir


def hierarchy_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the change log into the stored account mapping."""
    tables = Tables(spark, data_dir)
    mapping = StoredMapping(spark, resolve_output_dir(spark, output_dir, "mapping"))
    mapping.initialize(tables.hierarchy)
    mapping.merge(tables.updates)
    return mapping.current()


def hierarchy_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each account's mapping with its validity period (SCD Type 2)."""
    tables = Tables(spark, data_dir)
    versions = history.build_mapping_history(tables.hierarchy, tables.updates)
    return overwrite_table(
        versions, f"{resolve_output_dir(spark, output_dir, 'mapping')}/history"
    )


def as_of_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amounts and outlet counts per manager, using the account mapping as of each entry's arrival."""
    tables = Tables(spark, data_dir)
    return history.summarize_as_of(*tables.report_inputs, tables.updates)


def reassignment_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amounts reassigned between managers when the report is rerun with the corrected mapping."""
    tables = Tables(spark, data_dir)
    return history.compute_reassigned_amounts(*tables.report_inputs, tables.updates)


def account_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse each account's distributor chain, detecting dangling references and cycles."""
    return networks.resolve_account_ancestry(Tables(spark, data_dir).hierarchy)


def inherited_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a manager for each incompletely mapped account, based on its nearest mapped distributor."""
    return networks.resolve_inherited_managers(Tables(spark, data_dir).hierarchy)


def distributor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each distributor's activity across its entire account network, at any depth."""
    return networks.distributor_rollup(*Tables(spark, data_dir).report_inputs)


def merchant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts linked by shared outlet names, each of which may be a single merchant."""
    return networks.merchant_groups(Tables(spark, data_dir).orders)
