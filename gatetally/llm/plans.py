"""Jobs that run the corpus operators with production settings on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size, sort_array

from gatetally.llm import (
    decontamination,
    html_text,
    jaccard,
    language_id,
    line_dedup,
    packing,
    top_k,
    toxicity,
    warc,
)
from gatetally.sources.tables import Tables
from gatetally.storage.scratch import resolve_output_dir, materialize

NEIGHBOURS = 5
QUERY_SAMPLE_INTERVAL = 50


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(Tables(spark, data_dir).path(table_name))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree in the near-duplicate graph."""
    return jaccard.link_documents(read_table(spark, data_dir, "documents"))


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, read each back through the URL index and return its record metadata."""
    pages = read_table(spark, data_dir, "pages")
    archive_dir = resolve_output_dir(spark, output_dir, "warc")
    warc.write_archive(pages, archive_dir)
    return warc.read_captures(
        warc.find_captures(pages, archive_dir), archive_dir
    ).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = _fold_id(4).eqNullSafe(2)
    model = language_id.train_language_model(docs.filter(~is_holdout))
    predictions = language_id.identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen line runs and boilerplate, returning each document's text and the removed positions."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_runs(
        docs, min_copies=line_dedup.BOILERPLATE_COPIES
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Tokenize and pack the documents, replacing each chunk's token ids with a checksum."""
    return packing.pack_pieces(
        packing.tokenize_into_pieces(docs)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = html_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours by inner product for each embedding whose id is a multiple of 50."""
    vectors = materialize(
        top_k.quantize(read_table(spark, data_dir, "embeddings")), "vectors"
    )
    return top_k.search(
        top_k.build_index(vectors),
        vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        NEIGHBOURS,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of 20% of the documents from training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, toxicity_model(spark, data_dir)).select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the labelled documents in ``data_dir``, excluding the holdout set."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_toxicity_holdout())
    return toxicity.train_toxicity(
        toxicity.labelled_texts(read_table(spark, data_dir, "documents"), train_labels)
    )


def _is_toxicity_holdout() -> Column:
    return _fold_id(5).eqNullSafe(0)


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds
