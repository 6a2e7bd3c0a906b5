"""Pack tokenized documents into as few training sequences as possible, splitting only those that do not fit in one."""

import os
from collections import Counter
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    sort_array,
    struct,
    when,
    xxhash64,
)

from gatetally.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    pack,
    concat_ranges,
    slice_text_batches,
)
from gatetally.llm.columns import utf8
from gatetally.llm.packing_plan import Configuration, plan_sequences
from gatetally.llm.tokenization import Encoder
from gatetally.llm.transfer import limit_arrow_batch_size
from gatetally.operators.ordered import count_before, with_running_aggregates
from gatetally.storage.scratch import materialize, scratch_scope

SEQUENCE_LENGTH = 2048
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Larger slices have fewer distinct words per byte.
_SLICE_BYTES = 3 * 2**20
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "n_pieces",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split it into pieces of at most ``sequence_length`` tokens.

    The short remainder piece comes first. A null or empty text yields only ``eos_id``. Each row is a separate document,
    even if its ``doc_id`` is null or duplicated. Other columns are ignored. ``tokenizer_file`` is read once on the
    driver and shipped with the tasks; it defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.

    Returns:
        ``doc_id``, the 0-based ``piece`` index, ``start`` (token offset within the document), ``length``, and the
        token ``ids`` packed as little-endian uint32.
    """
    tokenizer_json = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = Encoder(tokenizer_json)
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            token_ids, token_counts = encoder.encode(batch["text"].to_pylist())
            n_pieces = token_counts // sequence_length + 1
            doc_indices = parent_indices(n_pieces)
            piece_indices = concat_ranges(0, n_pieces)
            ends = (token_counts % sequence_length + 1)[
                doc_indices
            ] + piece_indices * sequence_length
            lengths = np.minimum(ends, sequence_length)
            token_ids = pack(
                np.insert(token_ids, lengths_to_offsets(token_counts)[1:], eos_id),
                lengths,
            )
            columns = [
                batch["doc_id"].take(doc_indices),
                piece_indices.astype(np.int32),
                ends - lengths,
                lengths,
                token_ids,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "piece", "start", "length", "ids"]
            )

    texts = limit_arrow_batch_size(docs).select(
        col("doc_id").cast("long"), utf8("text").alias("text")
    )
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and an ``offset``, both contiguous from 0.

    Only the length histogram is collected to the driver, and the size of the broadcast plan is also bounded by the
    sequence length. Pieces of equal length are interchangeable and fill the plan's slots in row hash order. The two
    columns are added or replaced, and all others are preserved. Empty input produces empty output.

    Raises:
        ValueError: if a length is null or not between 1 and ``sequence_length``.
    """
    spark = pieces.sparkSession
    with scratch_scope(spark) as materialize_result:
        rows = pieces.select(
            struct("*").alias("row"),
            col("length").cast("long"),
            xxhash64("*").alias("draw"),
        )
        rows = materialize(rows, "pieces")
        histogram = np.zeros(sequence_length + 1, np.int64)
        length_bucket = when(
            col("length").between(1, sequence_length), col("length")
        ).otherwise(0)
        for length, count in rows.groupBy(length_bucket).count().collect():
            histogram[length] = count
        if histogram[0]:
            raise ValueError(
                f"{histogram[0]} pieces have no length between 1 and {sequence_length}"
            )

        slots = spark.createDataFrame(_build_slot_table(plan_sequences(histogram)))
        ranked = with_running_aggregates(
            rows, ["length"], ["draw"], rank=count_before()
        )
        joined = ranked.join(broadcast(slots), "length").withColumn(
            "place", col("rank") - col("first_rank")
        )
        row = (
            col("row")
            .withField("sequence_id", expr("first_sequence + place div per_sequence"))
            .withField("offset", expr("first_offset + place % per_sequence * length"))
        )
        return materialize_result(
            joined.filter("place >= 0 AND place < n_pieces")
            .select(row.alias("row"))
            .select("row.*"),
            "packed",
        )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed :func:`tokenize_into_pieces` rows into ``ids``, ``doc_ids`` and ``offsets`` per sequence."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "members"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(members.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "members.doc_id AS doc_ids",
            "members.offset AS offsets",
        )
    )


def _build_slot_table(plan: Counter[Configuration]) -> pa.Table:
    """Return one row per configuration and piece length, mapping a range of piece ranks to sequences and offsets."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for configuration, n_sequences in sorted(plan.items()):
        offset = 0
        for length, per_sequence in Counter(configuration).items():
            slots.append(
                (
                    length,
                    next_rank[length],
                    n_sequences * per_sequence,
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += n_sequences * per_sequence
            offset += length * per_sequence
        first_sequence += n_sequences
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        list(_SLOT_COLUMNS),
    )
