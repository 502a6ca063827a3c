"""Near-duplicate document detection using SimHash fingerprints of word shingles."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollhouse.llm.anchors import TILE_SIZE, find_near_duplicate_edges
from pollhouse.llm.batches import (
    Words,
    expand_group_indices,
    sizes_to_offsets,
    normalize_text,
    with_computed_columns,
)
from pollhouse.operators.components import connected_components
from pollhouse.operators.joins import lookup
from pollhouse.session import materialize, scratch_tables

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**15


def with_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add or replace ``fingerprint``, the 64-bit SimHash of the full ``text`` as a signed integer.

    ASCII letters are lowercased, and each shingle is space-joined and hashed with XXH64. A bit is
    set if it is set in more than half of the hashes, counting duplicates. A text shorter than
    ``shingle_words`` is treated as a single shingle. Null or blank text has a fingerprint of zero.
    """

    def fingerprint_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        return {
            "fingerprint": _compute_fingerprints(
                Words.of(pc.ascii_lower(texts)), shingle_words
            )
        }

    return with_computed_columns(
        documents, "fingerprint bigint", lambda: fingerprint_batch, normalize_text()
    )


def _compute_fingerprints(words: Words, shingle_words: int) -> np.ndarray:
    all_words = pa.ListArray.from_arrays(
        [0, len(words.strings)], words.strings.cast(pa.binary())
    )
    joined_text = pc.binary_join(all_words, b" ")[0].as_py()
    word_starts = sizes_to_offsets(pc.binary_length(words.strings).to_numpy() + 1)
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
    doc_indices, shingle_positions = expand_group_indices(shingle_counts)

    bit_counts = np.zeros((len(shingle_counts), 64), np.int64)
    for offset in range(0, len(doc_indices), _SHINGLES_PER_BATCH):
        batch_docs = doc_indices[offset : offset + _SHINGLES_PER_BATCH]
        starts = (
            words.offsets[batch_docs]
            + shingle_positions[offset : offset + _SHINGLES_PER_BATCH]
        )
        spans = zip(
            word_starts[starts].tolist(),
            (word_starts[starts + widths[batch_docs]] - 1).tolist(),
            strict=True,
        )
        shingles = [joined_text[start:stop] for start, stop in spans]
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)),
            "<u8",
            len(shingles),
        )
        bits = (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .astype(np.uint16)
        )
        doc_starts = np.flatnonzero(np.diff(batch_docs, prepend=-1))
        # Sum four 16-bit counters at once as a uint64; batches are too small for any counter to overflow.
        bit_counts[batch_docs[doc_starts]] += np.add.reduceat(
            bits.view(np.uint64), doc_starts
        ).view(np.uint16)
    return (
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``doc_id``, ``fingerprint``, ``component_id`` (the group's minimum
    id) and ``component`` (a representative fingerprint). Fingerprints are deduplicated before the
    search. Null and blank texts are matched like any others. Rows with null ids are included, but a
    group containing only such rows has a null ``component_id``. Other input columns are ignored.
    """
    spark = documents.sparkSession
    with scratch_tables(spark, "simhash") as store:
        fingerprints = store(
            with_fingerprints(documents.select("doc_id", "text"), shingle_words).drop(
                "text"
            )
        )
        distinct = store(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
        )
        # Each fingerprint is replicated many times, so don't let the small input size determine parallelism.
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        repartitioned = distinct.select("fingerprint").repartition(
            num_partitions, "fingerprint"
        )
        components = connected_components(
            find_near_duplicate_edges(repartitioned, max_distance, store, tile_size)
        )
        members = distinct.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        ).withColumn("component", F.coalesce("component", "fingerprint"))
        component_ids = members.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        )
        grouped = lookup(
            fingerprints, lookup(members, component_ids, ["component"]), ["fingerprint"]
        )
        return materialize(
            grouped.select("doc_id", "fingerprint", "component_id", "component"),
            "near-duplicates",
        )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the lowest ``doc_id`` in each group from ``group_near_duplicates``.

    All columns are preserved. Documents are identified by id: if several rows share one, the row
    whose text sorts first is kept. Rows with a null id are dropped.
    """
    min_ids = (
        group_near_duplicates(documents, shingle_words, max_distance)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    candidates = documents.select(F.struct("*").alias("row"), "doc_id").join(
        min_ids, "doc_id", "semi"
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    return candidates.withColumn("copy", row_number).filter("copy = 1").select("row.*")
