"""Batched Viterbi segmentation that reuses work across words with a common prefix.

Iterating over sorted words is a depth-first traversal of their trie. The forward pass keeps one
score per depth on a stack, so it only processes the characters after the prefix that a word shares
with the previous word.

A unigram model scores a path by summing its piece scores. BPE scores are merge ranks and cannot be
meaningfully summed. Instead, a path is the BPE segmentation if and only if every pair of adjacent
pieces is reproduced when their characters are merged from scratch. That check serves as the
transition score (zero or negative infinity), so exactly one path reaches each node.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

MAX_CACHE_ENTRIES = 1_000_000

# A piece that ends at a node: the negative offset to its start node, its text, its encoded bytes,
# and a cache of whether it can follow a given previous piece.
Ending = tuple[int, str, bytes, dict[str, bool]]

# A trie node: the longest suffix that is still a prefix of some piece, the last edge of its best
# path, and the state needed to extend that path: its last piece (BPE) or its score (unigram).
Node = tuple[str, Ending | None, str | float]


class Lattice:
    """Segmentation lattice over a model's pieces. Unknown characters become single-character pieces."""

    def __init__(
        self,
        scores: Mapping[str, float],
        is_bpe: bool,
        unknown_score: float,
        encode_piece: Callable[[str], bytes],
    ):
        self._scores = scores
        self._merges = is_bpe
        self._unknown_score = unknown_score
        self._spell = encode_piece
        self._beginnings = {
            piece[:n] for piece in scores for n in range(1, len(piece) + 1)
        }
        self._forget()

    def segment(self, words: Iterable[str]) -> Iterator[bytes]:
        """Yield each word's best path as concatenated encoded pieces. Sorted input maximises reuse."""
        stack: list[Node] = [("", None, "" if self._merges else 0.0)]
        select_ending = self._only_ending if self._merges else self._best_ending
        previous = ""
        for word in words:
            prefix_len = 0
            for char, previous_char in zip(word, previous):
                if char != previous_char:
                    break
                prefix_len += 1
            del stack[prefix_len + 1 :]
            suffix, previous = stack[-1][0], word
            for char in word[prefix_len:]:
                suffix += char
                suffix, endings = self._steps.get(suffix) or self._step(suffix)
                stack.append(select_ending(stack, suffix, endings))
            depth, path = len(word), []
            while depth:
                ending = stack[depth][1]
                path.append(ending[2])
                depth += ending[0]
            yield b"".join(path[::-1])

    def _forget(self) -> None:
        self._steps: dict[str, tuple[str, list[Ending]]] = {}
        self._fits_after: dict[str, dict[str, bool]] = defaultdict(dict)
        self._n_learned = 0

    def _count_learned(self) -> None:
        self._n_learned += 1
        if self._n_learned > MAX_CACHE_ENTRIES:
            self._forget()

    def _step(self, text: str) -> tuple[str, list[Ending]]:
        """Cache and return the longest suffix that is a piece prefix, and the pieces that end ``text``."""
        self._count_learned()
        suffixes = [text[start:] for start in range(len(text))]
        pieces = [
            sys.intern(suffix)
            for suffix in suffixes
            if suffix in self._scores or len(suffix) == 1
        ]
        endings = [
            (-len(piece), piece, self._spell(piece), self._fits_after[piece])
            for piece in pieces
        ]
        self._steps[text] = (
            next((suffix for suffix in suffixes if suffix in self._beginnings), ""),
            endings,
        )
        return self._steps[text]

    def _best_ending(
        self, stack: list[Node], suffix: str, endings: list[Ending]
    ) -> Node:
        best, best_score = None, -math.inf
        for ending in endings:
            score = stack[ending[0]][2] + self._scores.get(
                ending[1], self._unknown_score
            )
            if score > best_score:
                best, best_score = ending, score
        return suffix, best, best_score

    def _only_ending(
        self, stack: list[Node], suffix: str, endings: list[Ending]
    ) -> Node:
        for ending in endings:
            offset, piece, _, transition_cache = ending
            previous_piece = stack[offset][2]
            if (is_valid := transition_cache.get(previous_piece)) is None:
                self._count_learned()
                is_valid = transition_cache[previous_piece] = self._survives(
                    previous_piece, piece
                )
            if is_valid:
                break
        return suffix, ending, piece

    def _survives(self, left: str, right: str) -> bool:
        """Check whether applying BPE merges to the characters of two pieces reproduces those pieces."""
        parts = list(left + right)
        while len(parts) > 1:
            ranks = [self._scores.get(a + b, -math.inf) for a, b in pairwise(parts)]
            if (best_rank := max(ranks)) == -math.inf:
                break
            idx = ranks.index(best_rank)
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
        return parts == ([left, right] if left else [right])
