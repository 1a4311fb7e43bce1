"""Word-level suffix automaton (Blumer et al., 1985) that tracks the first document containing each phrase."""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Accepts every phrase in the given (doc_id, words) passages, using fewer than two states per word.

    Passages are added in id order, so a state's phrases first occur in the document that was being added when that
    state, or the state it was cloned from, was created.
    """

    def __init__(self, passages: Iterable[tuple[int, Sequence[bytes]]]):
        self._moves = [{}]
        self._link = [-1]
        self._depth = [0]
        self._first_doc = [None]
        state = 0
        for doc_id, words in sorted(passages):
            # None is a sentinel that stops matches from crossing passage boundaries.
            for word in (*words, None):
                state = self._extend(state, word, doc_id)

    def matching_statistics(self, words: Iterable[bytes], doc_id: int) -> Iterator[int]:
        """Yield, per word, the length of the longest phrase ending there that occurs in a document before `doc_id`."""
        transitions = self._moves
        link = self._link
        depth = self._depth
        first_doc = self._first_doc
        state = match_length = 0
        for word in words:
            while True:
                target = transitions[state].get(word)
                if target is not None and first_doc[target] < doc_id:
                    state, match_length = target, match_length + 1
                    break
                if not state:
                    break
                state = link[state]
                match_length = depth[state]
            yield match_length

    def repeated_spans(
        self, words: Iterable[bytes], doc_id: int, min_words: int
    ) -> list[list[int]]:
        """Return the maximal half-open spans covered by phrases of `min_words` or more words from earlier documents."""
        spans = []
        for end, match_length in enumerate(self.matching_statistics(words, doc_id), 1):
            if match_length < min_words:
                continue
            if spans and end - match_length <= spans[-1][1]:
                spans[-1][1] = end
            else:
                spans.append([end - match_length, end])
        return spans

    def _extend(self, state: int, word: bytes | None, doc_id: int) -> int:
        transitions = self._moves
        link = self._link
        depth = self._depth
        new_state = self._add_state({}, 0, depth[state] + 1, doc_id)
        while state >= 0 and word not in transitions[state]:
            transitions[state][word] = new_state
            state = link[state]
        if state < 0:
            return new_state
        target = link[new_state] = transitions[state][word]
        if depth[target] > depth[state] + 1:
            clone = self._add_state(
                transitions[target].copy(),
                link[target],
                depth[state] + 1,
                self._first_doc[target],
            )
            link[target] = link[new_state] = clone
            while state >= 0 and transitions[state][word] == target:
                transitions[state][word] = clone
                state = link[state]
        return new_state

    def _add_state(
        self, transitions: dict, link: int, depth: int, first_doc: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(link)
        self._depth.append(depth)
        self._first_doc.append(first_doc)
        return len(self._moves) - 1
