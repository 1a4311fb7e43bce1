"""Counts byte-pair encoding (BPE) tokens using a heap and a linked list, without producing token ids."""

from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from foldcast.llm.arrays import sizes_to_offsets
from foldcast.llm.byte_bpe import ByteBpe
from foldcast.llm.fragments import FragmentProcessor
from foldcast.llm.texts import apply_text_kernel


def with_token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each full text, using the byte-level BPE file at `vocabulary`.

    The count equals the length of the `tokenizers` encoding without BOS or EOS tokens; a special token within a text
    counts as one. Both columns are 0 for null or empty text. Rows are counted independently, regardless of id, and
    empty input produces empty output. No shuffle is required.
    """
    counter = docs.sparkSession.sparkContext.broadcast(
        TokenCounter(ByteBpe(vocabulary))
    )
    return apply_text_kernel(
        docs,
        lambda texts: [pc.binary_length(texts), counter.value.count(texts)],
        "n_bytes long, n_tokens long",
    )


class TokenCounter:
    def __init__(self, vocabulary: ByteBpe):
        self._vocabulary = vocabulary

    def count(self, texts: pa.BinaryArray) -> np.ndarray:
        counts, text_offsets = self._fragments.solve(texts)
        return np.diff(sizes_to_offsets(counts.to_numpy())[text_offsets])

    @cached_property
    def _fragments(self) -> FragmentProcessor:
        return FragmentProcessor(
            self._vocabulary.find_cuts, self._count_fragments, pa.int32()
        )

    def _count_fragments(self, fragments: list[str]) -> list[int]:
        ranks = self._vocabulary.merge_ranks
        added_token_pattern = self._vocabulary.added_pattern
        pre_tokenize = self._vocabulary.tokenizer.pre_tokenizer.pre_tokenize_str
        counts = []
        for fragment in fragments:
            segments = added_token_pattern.split(fragment)
            num_tokens = len(segments) - 1
            for segment in segments:
                for word, _ in pre_tokenize(segment):
                    num_tokens += len(word) - count_merges(word, ranks)
            counts.append(num_tokens)
        return counts


def count_merges(word: str, ranks: dict[tuple[str, str], int]) -> int:
    """Count the BPE merges in `word` in O(n log n), merging the lowest-ranked adjacent pair first (leftmost on ties).

    The heap uses lazy deletion: entries invalidated by a merge stay in place and are skipped when popped.
    """
    get_rank = ranks.get
    # The trailing sentinel terminates both ends of the linked list, since it is also at index -1.
    symbols = [*word, None]
    prev_pos = list(range(-1, len(word)))
    next_pos = list(range(1, len(word) + 2))
    heap = [
        (rank, pos)
        for pos, rank in enumerate(map(get_rank, pairwise(word)))
        if rank is not None
    ]
    heapify(heap)
    num_merges = 0
    while heap:
        rank, pos = heappop(heap)
        second_pos = next_pos[pos]
        if get_rank((symbols[pos], symbols[second_pos])) != rank:
            continue
        num_merges += 1
        symbols[pos] = merged = symbols[pos] + symbols[second_pos]
        symbols[second_pos] = None
        left, right = prev_pos[pos], next_pos[second_pos]
        next_pos[pos], prev_pos[right] = right, pos
        if (rank := get_rank((symbols[left], merged))) is not None:
            heappush(heap, (rank, left))
        if (rank := get_rank((merged, symbols[right]))) is not None:
            heappush(heap, (rank, pos))
    return num_merges
