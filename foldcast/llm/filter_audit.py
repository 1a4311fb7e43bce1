"""Audit how document filters interact: each filter's removals, redundancy and losses under every filter order.

All filters are evaluated once per document to produce a failure bitmask. Masks are aggregated before the shuffle, so a
group (``part``) of any size reduces to a few dozen rows. These form a count-weighted decision diagram, and swapping
adjacent levels enumerates all orders. The path on which every filter passes gives the per-step counts for an order.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldcast.llm.decision_diagram import DecisionDiagram
from foldcast.llm.texts import WORD_PATTERN
from foldcast.session import materialize, ship_package

# Seven filters have 5,040 permutations, which gives 35,280 output rows per part.
MAX_FILTERS = 7
MIN_WORDS = 200
MIN_DISTINCT_PCT = 50
MAX_UPPERCASE_PCT = 2
SYMBOL_PATTERN = "[#$%&*|]"

_STEPS_SCHEMA = "part string, filter_order array<string>, step int, kept long, removed long, redundant long, unique_fails long"


def audit_filters(
    df: DataFrame,
    part: Column,
    failures: Mapping[str, Column],
    losses: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return row counts for every ``part``, ``filter_order`` and one-based ``step``, including zero counts.

    ``kept`` counts the rows remaining after the step and ``removed`` the rows it drops. ``redundant`` counts rows that
    fail the step's filter but were removed earlier, and ``unique_fails`` rows that fail only that filter. Each entry in
    `losses` adds a count of the removed rows that meet its condition. ``shapley`` is the filter's removals summed over
    all orders.

    `failures` maps each filter name to its failure condition. A null condition counts as false, and a null part becomes
    the empty string. Duplicate rows are counted individually. An empty input has no parts, so it produces no rows.
    """
    if not 1 <= len(failures) <= MAX_FILTERS:
        raise ValueError(f"An audit takes 1 to {MAX_FILTERS} filters.")
    filter_names, losses = list(failures), losses or {}
    schema = StructType.fromDDL(
        ", ".join(
            [_STEPS_SCHEMA, *(f"`{name}` long" for name in losses), "shapley long"]
        )
    )
    arrow_schema = to_arrow_schema(schema)

    def audit_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                diagram = DecisionDiagram(
                    {entry["mask"]: tuple(entry["counts"]) for entry in row["masks"]},
                    len(filter_names),
                )
                steps = (
                    (row["part"], *step)
                    for step in _compute_step_counts(diagram, filter_names)
                )
                yield pa.record_batch(list(zip(*steps)), schema=arrow_schema)

    mask = sum(
        F.when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(failures.values())
    )
    count_flags = F.array(F.lit(True), *losses.values())
    flagged = df.select(
        F.coalesce(part.cast("string"), F.lit("")).alias("part"),
        mask.alias("mask"),
        count_flags.alias("met"),
    )
    counts = F.array(*(F.count_if(flagged["met"][i]) for i in range(1 + len(losses))))
    mask_counts = flagged.groupBy("part", "mask").agg(counts.alias("counts"))
    masks_by_part = mask_counts.groupBy("part").agg(
        F.collect_list(F.struct("mask", "counts")).alias("masks")
    )
    ship_package(df.sparkSession)
    return masks_by_part.mapInArrow(audit_batches, schema)


def _compute_step_counts(
    diagram: DecisionDiagram, filter_names: Sequence[str]
) -> Iterator[tuple]:
    """Yield the counts for each step of every filter order.

    A filter's total failures are the rows it removes when it runs first, and its unique failures are the rows it
    removes when it runs last.
    """
    paths = {order: list(diagram.all_pass_path()) for order in diagram.every_order()}
    total_fails = {}
    unique_fails = {}
    shapley = Counter()
    for order, path in paths.items():
        removals = [removed for _, (removed, *_) in path]
        total_fails[order[0]], unique_fails[order[-1]] = removals[0], removals[-1]
        shapley.update(dict(zip(order, removals)))
    for order, path in paths.items():
        ordered_names = [filter_names[filter_id] for filter_id in order]
        for step, (filter_id, ((kept, *_), (removed, *loss_counts))) in enumerate(
            zip(order, path), 1
        ):
            yield ordered_names, step, kept, removed, total_fails[
                filter_id
            ] - removed, unique_fails[filter_id], *loss_counts, shapley[filter_id]


def evaluate_text_filters(docs: DataFrame, part: Column) -> DataFrame:
    """Return each document's ``doc_id`` and ``part``, with a failure flag for each of five common filters.

    A document is ``short`` if it has under 200 words, ``repetitive`` if under half of them are distinct, ``shouting``
    if over 2% of its characters are A to Z, ``symbolic`` if it matches `SYMBOL_PATTERN`, and a ``copy`` if a document
    with a smaller id has the same text, even if that document fails other filters. Texts are never truncated, and null
    counts as empty. Rows that tie for the smallest id or have a null id are not flagged as copies. Deduplication
    shuffles only digests, not texts.
    """
    texts = docs.select(
        "doc_id", part.alias("part"), F.coalesce("text", F.lit("")).alias("text")
    )
    tokenized = texts.withColumn(
        "words", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
    )
    flagged = tokenized.selectExpr(
        "doc_id",
        "part",
        f"size(words) < {MIN_WORDS} AS short",
        f"100L * size(array_distinct(words)) < {MIN_DISTINCT_PCT}L * size(words) AS repetitive",
        f"100L * regexp_count(text, '[A-Z]') > {MAX_UPPERCASE_PCT}L * length(text) AS shouting",
        f"text RLIKE '{SYMBOL_PATTERN}' AS symbolic",
        "unhex(sha2(text, 256)) AS digest",
    )
    flagged = materialize(flagged)
    originals = flagged.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.lit(True).alias("original")
    )
    # Including the id in the join key spreads duplicates of one text across all tasks, which avoids skew.
    joined = flagged.join(originals.hint("merge"), ["doc_id", "digest"], "left")
    return joined.withColumn(
        "copy", F.expr("doc_id IS NOT NULL AND original IS NULL")
    ).drop("digest", "original")
