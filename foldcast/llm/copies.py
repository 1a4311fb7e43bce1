"""Deduplication weights that make each group of exact and near duplicates count as one text in corpus statistics.

Near duplicates are found with MinHash LSH over word shingles (Broder, 1997): texts with Jaccard similarity s match in
at least one band with probability 1 - (1 - s^4)^16, which is 0.9998 at 0.8, 0.64 at 0.5 and 0.002 at 0.1. SimHash is
too strict here: among thousands of lightly edited duplicates, it misses enough to distort the counts.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.llm.arrays import run_start_mask, mix, to_list_array
from foldcast.llm.frames import join_sparse
from foldcast.llm.texts import WordBatch, apply_text_kernel
from foldcast.operators.frames import group_and_aggregate, project, stack_variants
from foldcast.session import materialize

SHINGLE_WORDS = 3
NUM_BANDS = 16
HASHES_PER_BAND = 4
# Multiplying by an odd number permutes the 64-bit hashes.
MINHASH_MULTIPLIERS = mix(
    np.arange(1, NUM_BANDS * HASHES_PER_BAND + 1, dtype=np.uint64), np.uint64(0)
) | np.uint64(1)


def compute_dedup_weights(
    docs: DataFrame, subset_ids: DataFrame | None = None
) -> DataFrame:
    """Return each ``text`` with its ``weight`` in the corpus and its ``chosen_weight`` within a subset.

    `subset_ids` lists the subset's ``doc_id`` values. In either scope, a text has weight 1 if it has no near duplicate
    there with a lower hash, and 0 otherwise. The weight goes to the text's row with the smallest id and is split evenly
    among ties. Rows where both weights are 0 are omitted. MinHash signatures are computed once for both scopes.

    Matching is ASCII case-insensitive. Texts shorter than one shingle only match exact duplicates. Null texts are
    dropped.
    """
    doc_id_col = docs["doc_id"] if "doc_id" in docs.columns else F.lit(0)
    texts = docs.select(
        doc_id_col.alias("doc_id"), F.xxhash64("text").alias("key"), "text"
    ).filter("text IS NOT NULL")
    signatures = materialize(
        apply_text_kernel(
            texts, _compute_band_hashes, "bands array<long>", "text", F.col("key")
        ).drop("text")
    )
    row_counts = group_and_aggregate(
        signatures, ["key", "doc_id"], {"ties": "count(*)"}
    )
    canonical_docs = group_and_aggregate(
        row_counts,
        ["key"],
        {"carrier": "min(struct(doc_id, ties))", "copies": "sum(ties)"},
    )
    dedup_status = canonical_docs.join(
        _find_band_representatives(signatures, subset_ids).hint("merge"), "key", "left"
    )
    weight_overrides = dedup_status.filter(
        "copies > 1 OR leads IS NOT TRUE OR leads_chosen"
    ).drop("copies")
    row_weight_expr = "IF(doc_id <=> carrier.doc_id, 1 / carrier.ties, 0D)"
    weight_exprs = {
        "weight": f"CASE WHEN carrier IS NULL THEN 1D WHEN leads THEN {row_weight_expr} ELSE 0D END",
        "chosen_weight": f"IF(leads_chosen, {row_weight_expr}, 0D)",
    }
    return project(
        join_sparse(texts, weight_overrides, "key", "left"), ["text"], weight_exprs
    ).filter("weight + chosen_weight > 0")


def _find_band_representatives(
    signatures: DataFrame, subset_ids: DataFrame | None
) -> DataFrame:
    """For each ``key`` that is the minimum of any LSH bucket, flag whether it is the minimum in all of its bands.

    ``leads`` covers the whole corpus and ``leads_chosen`` the subset. The minima are plain aggregations, so large
    groups are partially aggregated before the shuffle.
    """
    if subset_ids is None:
        flagged_df = signatures.withColumn("chosen", F.lit(False))
    else:
        flagged_df = join_sparse(
            signatures,
            subset_ids.selectExpr("doc_id", "true AS chosen").distinct(),
            "doc_id",
            "left",
        )
    bands_df = flagged_df.select("key", "chosen", F.explode("bands").alias("band"))
    min_keys = group_and_aggregate(
        bands_df,
        ["band"],
        {"of_all": "min(key)", "of_chosen": "min(key) FILTER (WHERE chosen)"},
    )
    representatives = stack_variants(
        min_keys,
        [],
        [{"key": "of_all", "chosen": "false"}, {"key": "of_chosen", "chosen": "true"}],
    )
    flag_aggs = {
        "leads": f"count_if(NOT chosen) = {NUM_BANDS}",
        "leads_chosen": f"count_if(chosen) = {NUM_BANDS}",
    }
    return group_and_aggregate(
        representatives.filter("key IS NOT NULL"), ["key"], flag_aggs
    )


def _compute_band_hashes(
    texts: pa.BinaryArray, keys: pa.Int64Array
) -> list[pa.ListArray]:
    words = WordBatch(pc.ascii_lower(texts.view(pa.string())).view(pa.binary()))
    shingle_starts = words.window_starts(SHINGLE_WORDS)
    shingles = words.window_hashes(SHINGLE_WORDS)[shingle_starts]
    text_indices = words.text_no[shingle_starts]
    text_starts = np.flatnonzero(run_start_mask(text_indices))
    bands = np.tile(np.arange(NUM_BANDS, dtype=np.uint64), (len(texts), 1))
    # A text with no shingles falls back to its own hash for every MinHash value.
    min_hashes = keys.to_numpy().astype(np.uint64)
    for i, multiplier in enumerate(MINHASH_MULTIPLIERS):
        min_hashes[text_indices[text_starts]] = np.minimum.reduceat(
            shingles * multiplier, text_starts
        )
        bands[:, i % NUM_BANDS] = mix(bands[:, i % NUM_BANDS], min_hashes)
    return [
        to_list_array(
            bands.ravel().view(np.int64),
            np.repeat(np.arange(len(texts)), NUM_BANDS),
            len(texts),
        )
    ]
