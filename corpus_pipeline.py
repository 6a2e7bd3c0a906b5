"""Build packed training sequences from raw documents: toxicity filtering, deduplication, decontamination, packing.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns. ``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark`` tables. Stage outputs
are written as Parquet to the shared checkpoint directory, so losing an executor only reruns tasks of the current stage.
No stage drops a row for having null or empty text or a null id, and empty input produces empty output. Stages that
run Python code first make the executors release idle heap memory left by earlier stages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from gatetally.llm import decontamination, jaccard, line_dedup, plans, toxicity
from gatetally.llm.transfer import release_idle_heap
from gatetally.storage.scratch import materialize, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the labelled documents in ``sf_dir``."""
    release_idle_heap(spark)
    return toxicity.drop_toxic(docs, plans.toxicity_model(spark, sf_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later duplicates of line runs and boilerplate, update ``n_chars``, and drop documents this leaves blank."""
    other_columns = struct("*").withField("text", lit("")).alias("doc")
    texts = docs.select("doc_id", "text", other_columns)
    cleaned = line_dedup.remove_repeated_runs(
        texts, min_copies=line_dedup.BOILERPLATE_COPIES
    )
    is_changed = col("n_removed_lines") > 0
    doc = col("doc").withField("text", col("text"))
    if "n_chars" in docs.columns:
        doc = doc.withField(
            "n_chars", when(is_changed, length("text")).otherwise(col("doc.n_chars"))
        )
    return (
        cleaned.filter(~is_changed | col("text").rlike(r"\S"))
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, and deduplicate rows by id."""
    release_idle_heap(spark)
    return jaccard.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the benchmark."""
    release_idle_heap(spark)
    return decontamination.drop_contaminated(
        docs, plans.read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return a manifest of each chunk's position in the training sequences."""
    release_idle_heap(spark)
    return plans.packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Only the final stage's output is retained."""
    docs = plans.read_table(spark, sf_dir, "documents")
    *cleaning_stages, (last_name, last_stage) = STAGES
    with scratch_scope(spark) as persist_result:
        for name, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir), name)
        return persist_result(last_stage(spark, docs, sf_dir), last_name)
