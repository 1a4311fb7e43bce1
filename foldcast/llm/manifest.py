"""Merkle manifest for a dataset: a root hash that commits to every row, plus a short inclusion proof per row.

Each source has its own tree over its rows, ordered by id. A top-level tree combines their roots (*subroots*), ordered
by source with nulls first. The rank of a row's id in its source's bitmap determines the leaf's run (sibling group)
and slot, so leaves never need sorting. Each level groups nodes by run and hashes each run into a parent node.

All hashes are lowercase hex SHA-256, and a parent hashes the concatenated hex digests of its children. The last run
of a level is hashed even if it has one node, but a single leaf is its own subroot, and a single subroot is the root.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcast.functions.expressions import array_of
from foldcast.llm.bitmap_ranks import find_missing_ids, build_rank_index, with_ranks
from foldcast.llm.frames import with_positions
from foldcast.operators.frames import group_and_aggregate, with_expr_columns, project
from foldcast.session import materialize
from foldcast.sources.files import read_json, write_json, write_table

_RUN_COLUMNS = ["tree", "run", "size", "slots"]
_PROOF_COLUMNS = ["subroot", "root", "proof"]
_EMPTY_PROOF = "CAST(array() AS array<struct<left: string, right: string>>)"
_PARENT_HASH_EXPR = "IF(size = 1, slots[0], sha2(concat_ws('', slots), 256))"


@dataclass(frozen=True)
class MerkleLayout:
    """Tree settings: the `fields` hashed into a leaf, the `group` column (one tree per value), and the `fan_out`."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "source"
    fan_out: int = 16

    def __post_init__(self):
        if not self.fields or not 2 <= self.fan_out <= 256:
            raise ValueError("A leaf needs a field, and a node 2 to 256 children.")

    def leaves(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``tree``, ``id`` and ``digest``. Fields are encoded as '<byte length>:<value>', nulls as '-'."""
        values = (docs[name].cast("string") for name in self.fields)
        encoded = (
            F.coalesce(
                F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")
            )
            for v in values
        )
        tree = F.coalesce(
            F.concat(F.lit("="), docs[self.group].cast("string")), F.lit("")
        )
        digest = F.sha2(F.concat(*encoded), 256)
        return docs.select(
            tree.alias("tree"),
            docs["doc_id"].cast("long").alias("id"),
            digest.alias("digest"),
        )


DOCUMENT_LAYOUT = MerkleLayout()


@dataclass(frozen=True)
class Manifest:
    """A dataset's Merkle `root` (None for an empty table), bitmap `index` of ids, and leaf `runs` with their proofs.

    Texts of any length are hashed in full on the map side and never shuffled. Null and empty fields hash differently.
    Rows with the same source and id, including nulls, share one leaf. If their contents differ, the leaf is the
    smallest hash and the other rows fail verification. Columns outside the layout are ignored.
    """

    layout: MerkleLayout
    root: str | None
    index: DataFrame
    runs: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, layout: MerkleLayout = DOCUMENT_LAYOUT) -> Self:
        leaves = materialize(layout.leaves(docs))
        fan_out = layout.fan_out
        index = build_rank_index(leaves, "tree")
        num_trees, max_tree_size = index.selectExpr(
            "count_if(before = 0)", "coalesce(max(size), 0)"
        ).first()
        levels = _build_tree_levels(
            with_ranks(leaves, index, "tree"), max_tree_size, fan_out
        )

        root_runs = project(
            _get_root_runs(levels, fan_out),
            ["digest"],
            {"top": f"struct({', '.join(_RUN_COLUMNS)}, level)"},
        )
        subroots = with_positions(
            with_expr_columns(root_runs, {"tree": "''", "size": f"{num_trees}L"}),
            "tree",
            ["top.tree"],
        )
        top_levels = _build_tree_levels(subroots, num_trees, fan_out)
        root_df = with_expr_columns(
            _get_root_runs(top_levels, fan_out),
            {"subroot": "digest", "root": "digest", "proof": _EMPTY_PROOF},
        )
        subroot_proofs = _attach_proofs(
            subroots, _propagate_proofs(top_levels, root_df, fan_out), fan_out
        )
        runs = _propagate_proofs(
            levels,
            subroot_proofs.selectExpr("top.*", "digest AS subroot", "root", "proof"),
            fan_out,
        )
        return cls(layout, root_df.first()["root"] if num_trees else None, index, runs)

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify the given rows against the manifest, without needing the rest of the dataset.

        Returns each row's ``doc_id``; the ``leaf``, ``subroot``, ``root`` and ``proof`` stored for its position; the
        ``folded_root`` recomputed from the row and that proof; and a ``verified`` flag. A row whose source and id are
        not in the manifest gets nulls and fails verification. Only the manifest's own `root` is trusted, so a tampered
        row fails even if the stored proofs are forged to match it.
        """
        ranked_leaves = with_ranks(self.layout.leaves(docs), self.index, "tree")
        leaf_proofs = _attach_proofs(
            ranked_leaves, self.runs, self.layout.fan_out, "left"
        )
        recomputed = leaf_proofs.withColumn(
            "folded_root",
            compute_root_from_proof(leaf_proofs["digest"], leaf_proofs["proof"]),
        )
        result = recomputed.selectExpr(
            "id AS doc_id", "recorded AS leaf", *_PROOF_COLUMNS, "folded_root"
        )
        return result.withColumn(
            "verified",
            F.coalesce(result["folded_root"] == F.lit(self.root), F.lit(False)),
        )

    def missing(self, docs: DataFrame) -> DataFrame:
        """Return the ``part`` (source as a string) and ``doc_id`` of each manifest row that is absent from `docs`.

        Proofs only cover rows that are present, so a copy is complete if all its rows verify and none are missing.
        This trusts the stored bitmaps and reads no text. A modified row is not reported unless its source or id changed.
        """
        missing_ids = find_missing_ids(self.index, self.layout.leaves(docs), "tree")
        return missing_ids.selectExpr(
            "IF(tree = '', NULL, substring(tree, 2)) AS part", "id AS doc_id"
        )

    def save(self, folder: str) -> None:
        """Write the ``index`` and ``runs`` tables, plus ``manifest.json`` with the root and layout."""
        write_table(self.index, f"{folder}/index")
        write_table(self.runs, f"{folder}/runs")
        write_json(
            self.runs.sparkSession,
            f"{folder}/manifest.json",
            {"root": self.root, **asdict(self.layout)},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        metadata = read_json(spark, f"{folder}/manifest.json")
        root = metadata.pop("root")
        return cls(
            MerkleLayout(**metadata),
            root,
            spark.read.parquet(f"{folder}/index"),
            spark.read.parquet(f"{folder}/runs"),
        )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf. Each proof step holds one level's concatenated ``left`` and ``right`` siblings."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256),
    )


def _build_tree_levels(
    nodes: DataFrame, max_tree_size: int, fan_out: int
) -> list[DataFrame]:
    """Build the runs of each level bottom-up, from nodes with ``tree``, ``position`` and ``size`` (node count) columns.

    A tree is excluded from higher levels once it fits in one run. `max_tree_size` is the largest ``size`` in `nodes`.
    """
    slots = array_of(
        f"min(digest) FILTER (WHERE position % {fan_out} = {slot})"
        for slot in range(fan_out)
    )
    runs = materialize(
        group_and_aggregate(
            with_expr_columns(nodes, {"run": f"position div {fan_out}"}),
            _RUN_COLUMNS[:-1],
            {"slots": slots},
        )
    )
    if max_tree_size <= fan_out:
        return [runs]
    parent_exprs = {
        "position": "run",
        "digest": _PARENT_HASH_EXPR,
        "size": f"(size + {fan_out - 1}) div {fan_out}",
    }
    parent_nodes = project(runs.filter(f"size > {fan_out}"), ["tree"], parent_exprs)
    return [
        runs,
        *_build_tree_levels(parent_nodes, -(-max_tree_size // fan_out), fan_out),
    ]


def _get_root_runs(levels: Sequence[DataFrame], fan_out: int) -> DataFrame:
    """Return the topmost run of each tree, with its ``level`` and the tree's root ``digest``."""
    level_dfs = (
        with_expr_columns(runs, {"level": str(level), "digest": _PARENT_HASH_EXPR})
        for level, runs in enumerate(levels)
    )
    return reduce(DataFrame.unionByName, level_dfs).filter(f"size <= {fan_out}")


def _propagate_proofs(
    levels: Sequence[DataFrame], root_runs: DataFrame, fan_out: int, level: int = 0
) -> DataFrame:
    """Propagate proofs down from `root_runs`, returning each run at `level` with the proof of its parent node."""
    level_root_runs = root_runs.filter(f"level = {level}").select(
        *_RUN_COLUMNS, *_PROOF_COLUMNS
    )
    if level == len(levels) - 1:
        return level_root_runs
    non_root_runs = _attach_proofs(
        with_expr_columns(levels[level], {"position": "run"}),
        _propagate_proofs(levels, root_runs, fan_out, level + 1),
        fan_out,
    )
    return non_root_runs.select(*_RUN_COLUMNS, *_PROOF_COLUMNS).unionByName(
        level_root_runs
    )


def _attach_proofs(
    nodes: DataFrame, runs: DataFrame, fan_out: int, how: str = "inner"
) -> DataFrame:
    """Join each node to its run, adding its slot's ``recorded`` hash and the run's proof with its siblings prepended.

    Proofs are large, so they are shuffled once per run and only copied to individual nodes after the shuffle.
    """
    run_lookup = project(
        runs,
        ["tree"],
        {"home_no": "run", "home": f"struct(size, slots, {', '.join(_PROOF_COLUMNS)})"},
    )
    joined = with_expr_columns(nodes, {"home_no": f"position div {fan_out}"}).join(
        run_lookup.hint("merge"), ["tree", "home_no"], how
    )
    slot = f"int(position % {fan_out})"
    left = f"slice(home.slots, 1, {slot})"
    right = f"slice(home.slots, {slot} + 2, {fan_out})"
    step = (
        f"named_struct('left', concat_ws('', {left}), 'right', concat_ws('', {right}))"
    )
    proof_exprs = {
        "recorded": f"get(home.slots, {slot})",
        "subroot": "home.subroot",
        "root": "home.root",
        "proof": f"IF(home.size > 1, concat(array({step}), home.proof), home.proof)",
    }
    return project(joined, nodes.columns, proof_exprs)
