"""Pack tokenised documents into as few fixed-length training sequences as possible.

A document is split only if it exceeds the sequence length. The pieces are hash-partitioned into groups of bounded size,
each with the same length distribution as the corpus, and each group is bin-packed independently. Compared with packing
all pieces globally, this costs about one extra partially filled sequence per group.
"""

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    floor,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from ridelens.llm.arrays import RaggedArray, ragged_arange
from ridelens.llm.bins import pack_bins
from ridelens.llm.expressions import text_or_empty
from ridelens.llm.tokens import load_encoder
from ridelens.llm.workers import map_batches, text_chunks

TOKENIZER_FILE = "byte_bpe_50k.json"

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

# The encoder scans all its known words once per chunk, so larger chunks amortise that cost.
_CHUNK_BYTES = 4 << 20


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 2048,
    end_id: int = 0,
    pieces_per_group: int = 20_000,
) -> DataFrame:
    """Tokenise each document, append the EOS token ``end_id``, and assign each piece a sequence and an offset.

    ``tokenizer_path`` is a ``tokenizers`` file readable by every executor, and defaults to ``TOKENIZER_FILE`` under
    ``$TOKENIZER_DIR``. Returns one row per piece: ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in
    the document), ``length``, ``ids`` (32-bit little-endian token ids), ``sequence_id`` and ``offset`` (position in the
    sequence, contiguous from 0). A document longer than ``capacity`` is split into full-length pieces, except for the
    first, which may be shorter.

    Null or empty text yields only the EOS token. Duplicate rows and rows with a null id are packed as separate
    documents. Other input columns are ignored, and empty input yields no sequences. Length ties are broken by id, so
    the output is deterministic.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    # Each token covers at least one byte, so this is an upper bound on the number of pieces.
    (max_pieces,) = texts.agg(F.sum(floor(octet_length("text") / capacity) + 1)).first()
    n_groups = math.ceil((max_pieces or 1) / pieces_per_group)

    def encode_and_split(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for rows in text_chunks(batch["text"], _CHUNK_BYTES):
            yield _split_into_pieces(
                batch["doc_id"][rows],
                load_encoder(path).encode(batch["text"][rows]),
                capacity,
                end_id,
            )
            pa.default_memory_pool().release_unused()

    encoded = map_batches(
        texts,
        encode_and_split,
        f"{_PIECES_SCHEMA}, short_ids array<smallint>, repeat long",
    )
    group_key = pmod(xxhash64("doc_id", "piece", "length", "repeat"), n_groups)
    pieces = encoded.withColumn("group", group_key).drop("repeat")
    zero = lit(0).cast("long")
    output_template = pieces.drop("group", "short_ids").withColumns(
        {"sequence_id": zero, "offset": zero}
    )
    return pieces.groupBy("group").applyInArrow(
        lambda group: _pack_group(group, capacity), output_template.schema.toNullable()
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate the output of ``pack_documents`` into one row per sequence.

    Each row has the concatenated, unpadded ``ids``, plus the pieces' ``doc_ids`` and ``lengths`` for attention masks.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def _split_into_pieces(
    doc_ids: pa.Array, tokens: RaggedArray, capacity: int, end_id: int
) -> pa.RecordBatch:
    """Append ``end_id`` to each document and split it into pieces of at most ``capacity`` tokens.

    ``repeat`` numbers the rows that share an id and acts as a salt, so duplicate rows can hash to different groups.
    """
    doc_lengths = tokens.lengths + 1
    n_pieces = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    piece_indices = ragged_arange(n_pieces)
    end = (
        doc_lengths[doc_indices]
        - (n_pieces[doc_indices] - 1 - piece_indices) * capacity
    )
    start = np.maximum(end - capacity, 0)
    ids = RaggedArray.of_lengths(
        np.insert(tokens.values, tokens.offsets[1:], end_id).astype("<u4", copy=False),
        end - start,
    )
    keys = doc_ids.to_pandas()
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": start,
            "length": end - start,
            **_downcast_token_ids(ids),
            "repeat": keys.groupby(keys, dropna=False)
            .cumcount()
            .to_numpy()[doc_indices],
        }
    )


def _downcast_token_ids(ids: RaggedArray) -> dict[str, pa.Array]:
    """Store token ids, which dominate shuffle size, in ``short_ids`` if they fit 16 bits and in ``ids`` otherwise."""
    n_pieces = len(ids.lengths)
    if ids.values.max() > np.iinfo(np.uint16).max:
        return {
            "ids": ids.to_binary(),
            "short_ids": pa.nulls(n_pieces, pa.list_(pa.int16())),
        }
    # Spark has no unsigned types, so the upper half of the uint16 range wraps to negative values during the shuffle.
    short_ids = pa.ListArray.from_arrays(ids.offsets, ids.values.astype(np.int16))
    return {"ids": pa.nulls(n_pieces, pa.binary()), "short_ids": short_ids}


def _upcast_token_ids(pieces: pa.Table) -> pa.Table:
    """Reverse ``_downcast_token_ids``. A group can contain both 16-bit and 32-bit pieces."""
    values = (
        pc.list_flatten(pieces["short_ids"]).to_numpy().view(np.uint16).astype("<u4")
    )
    ids = RaggedArray.of_lengths(
        values, pc.list_value_length(pieces["short_ids"]).fill_null(0).to_numpy()
    ).to_binary()
    if pieces["short_ids"].null_count:
        ids = pc.coalesce(pieces["ids"], ids)
    return pieces.drop_columns(["ids", "short_ids"]).append_column("ids", ids)


def _pack_group(group: pa.Table, capacity: int) -> pa.Table:
    pieces = _upcast_token_ids(
        group.sort_by(
            [(name, "ascending") for name in ("doc_id", "piece", "length", "start")]
        )
    )
    lengths = pieces["length"].to_numpy()
    bins = pack_bins(lengths, capacity)

    bin_order = np.argsort(bins, kind="stable")
    prefix_sums = np.cumsum(lengths[bin_order]) - lengths[bin_order]
    offsets = np.empty_like(lengths)
    offsets[bin_order] = (
        prefix_sums - prefix_sums[np.searchsorted(bins[bin_order], bins[bin_order])]
    )
    sequence_ids = (pieces["group"][0].as_py() << 32) + bins
    return (
        pieces.drop_columns("group")
        .append_column("sequence_id", [sequence_ids])
        .append_column("offset", [offsets])
    )
