"""Pure-Python reference implementation of document Merkle trees, built from sorted lists."""

from collections import defaultdict
from functools import reduce
from hashlib import sha256

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def hash_parts(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return hash_parts(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(leaves: dict, fan_out: int) -> tuple[str, dict]:
    """Return the root hash and each key's inclusion proof. Leaves are sorted by key, with None first."""
    keys = sorted(leaves, key=lambda key: (key is not None, key))
    level, proofs, leaves_per_node = (
        [leaves[key] for key in keys],
        {key: [] for key in keys},
        1,
    )
    while len(level) > 1:
        groups = [
            level[start : start + fan_out] for start in range(0, len(level), fan_out)
        ]
        for leaf_index, key in enumerate(keys):
            group_index, offset = divmod(leaf_index // leaves_per_node, fan_out)
            proofs[key].append(
                (
                    "".join(groups[group_index][:offset]),
                    "".join(groups[group_index][offset + 1 :]),
                )
            )
        level, leaves_per_node = [
            hash_parts(*group) for group in groups
        ], leaves_per_node * fan_out
    return level[0], proofs


def reference_verify_rows(
    recorded_rows: list[tuple], rows_to_verify: list[tuple], fan_out: int = 16
) -> list[tuple]:
    """For each row to verify, return its ID, leaf, subroot, root, proof, recomputed root and whether roots match."""
    leaves = defaultdict(dict)
    for row in sorted(recorded_rows, key=leaf_of):
        leaves[row[1]].setdefault(row[0], leaf_of(row))
    trees = {
        source: build_merkle_tree(source_leaves, fan_out)
        for source, source_leaves in leaves.items()
    }
    root, source_proofs = build_merkle_tree(
        {source: subroot for source, (subroot, _) in trees.items()}, fan_out
    )

    def verify_row(row: tuple) -> tuple:
        doc_id, source, *_ = row
        if doc_id not in leaves[source]:
            return doc_id, None, None, None, None, None, False
        subroot, doc_proofs = trees[source]
        proof = doc_proofs[doc_id] + source_proofs[source]
        computed_root = reduce(
            lambda node, siblings: hash_parts(siblings[0], node, siblings[1]),
            proof,
            leaf_of(row),
        )
        return (
            doc_id,
            leaves[source][doc_id],
            subroot,
            root,
            proof,
            computed_root,
            computed_root == root,
        )

    return list(map(verify_row, rows_to_verify))
