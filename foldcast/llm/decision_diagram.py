"""An ordered decision diagram over filter outcomes, where each node holds the document counts of its subdiagram."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from operator import add

Counts = tuple[int, ...]


@dataclass(eq=False, slots=True)
class Node:
    """Document counts, split into `passed` and `failed` children by the filter at this node's level."""

    counts: Counts
    passed: "Node | None" = None
    failed: "Node | None" = None


class _UniqueTable(dict):
    """The nodes of one level, keyed by their two children so that identical subdiagrams are shared."""

    def __missing__(self, children: tuple[Node, Node]) -> Node:
        passed, failed = children
        return self.setdefault(
            children,
            Node(tuple(map(add, passed.counts, failed.counts)), passed, failed),
        )


class DecisionDiagram:
    """A decision diagram built from the counts per observed failure bitmask, where bit v is set if filter v fails.

    `order` lists the filters from the root down. Every path visits every filter.
    """

    def __init__(self, counts: Mapping[int, Counts], num_filters: int):
        self.order = list(range(num_filters))
        terminals = {mask_counts: Node(mask_counts) for mask_counts in counts.values()}
        nodes = {mask: terminals[mask_counts] for mask, mask_counts in counts.items()}
        empty_node = Node((0,) * len(next(iter(terminals))))
        for bit in (1 << variable for variable in reversed(self.order)):
            unique_table, prefixes = _UniqueTable(), {mask & ~bit for mask in nodes}
            nodes = {
                mask: unique_table[
                    nodes.get(mask, empty_node), nodes.get(mask | bit, empty_node)
                ]
                for mask in prefixes
            }
            empty_node = unique_table[empty_node, empty_node]
        self._root = nodes[0]
        self._levels = [{self._root}]
        for _ in range(num_filters - 1):
            self._levels.append(
                {
                    child
                    for node in self._levels[-1]
                    for child in (node.passed, node.failed)
                }
            )

    def swap(self, level: int) -> None:
        """Swap a level with the one below it (Rudell, 1993). Nodes are updated in place, so no other level changes."""
        lower_table = _UniqueTable()
        for node in self._levels[level]:
            passed, failed = node.passed, node.failed
            node.passed, node.failed = (
                lower_table[passed.passed, failed.passed],
                lower_table[passed.failed, failed.failed],
            )
        self._levels[level + 1] = set(lower_table.values())
        self.order[level], self.order[level + 1] = (
            self.order[level + 1],
            self.order[level],
        )

    def all_pass_path(self) -> Iterator[tuple[Counts, Counts]]:
        """Yield each filter's passed and failed counts, in order, among documents that passed all earlier filters."""
        node = self._root
        for _ in self.order:
            yield node.passed.counts, node.failed.counts
            node = node.passed

    def every_order(self) -> Iterator[tuple[int, ...]]:
        """Yield every permutation of the filters, reordering the diagram in place with one adjacent swap per step."""
        yield tuple(self.order)
        for level in adjacent_transpositions(len(self.order)):
            self.swap(level)
            yield tuple(self.order)


def adjacent_transpositions(size: int) -> Iterator[int]:
    """Yield each index to swap with its successor in order to visit all permutations (Steinhaus-Johnson-Trotter)."""
    if size < 2:
        return
    sweeps = range(size - 2, -1, -1), range(size - 1)
    yield from sweeps[0]
    for step, index in enumerate(adjacent_transpositions(size - 1), 1):
        yield index + step % 2
        yield from sweeps[step % 2]
