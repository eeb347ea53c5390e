"""Single-pass Viterbi segmentation of text into scored pieces using an Aho-Corasick automaton."""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping
from typing import NamedTuple

# A piece matched at a state: (length, score, ID, output link). The output link points to the next
# shorter piece matched at that state, or is None.
Output = tuple[int, float, int, "Output | None"]


class PieceAutomaton(NamedTuple):
    """A trie of all pieces, with a failure link and the longest match for each state."""

    edges: list[dict[int, int]]
    failures: list[int]
    outputs: list[Output | None]

    @classmethod
    def build(cls, pieces: Mapping[bytes, tuple[int, float]]) -> PieceAutomaton:
        """Build from a mapping of piece to (ID, score), which must include every single byte."""
        edges: list[dict[int, int]] = [{}]
        terminals: dict[int, tuple[int, float, int]] = {}
        for piece, (piece_id, score) in pieces.items():
            state = 0
            for byte in piece:
                state = edges[state].setdefault(byte, len(edges))
                if state == len(edges):
                    edges.append({})
            terminals[state] = (len(piece), score, piece_id)

        failures: list[int] = [0] * len(edges)
        outputs: list[Output | None] = [None] * len(edges)
        queue = deque(edges[0].values())
        while queue:
            state = queue.popleft()
            output_link = outputs[failures[state]]
            outputs[state] = (
                (*terminals[state], output_link) if state in terminals else output_link
            )
            for byte, child in edges[state].items():
                suffix = failures[state]
                while byte not in edges[suffix]:
                    suffix = failures[suffix]
                failures[child] = edges[suffix][byte]
                queue.append(child)
        return cls(edges, failures, outputs)

    def best_pieces(self, text: bytes) -> list[int]:
        """Return the piece IDs of the highest-scoring segmentation.

        After each byte, the output links enumerate the pieces ending there, and each is used to
        update the best prefix score. Ties are broken in favor of the longer final piece.
        """
        edges, failures, outputs = self
        prefix_scores, backpointers, state = [0.0], [], 0
        for byte in text:
            while byte not in edges[state]:
                state = failures[state]
            state = edges[state][byte]
            length, score, _, link = best_match = outputs[state]
            best_score = prefix_scores[-length] + score
            while link:
                length, score, _, next_link = link
                if (candidate_score := prefix_scores[-length] + score) > best_score:
                    best_score, best_match = candidate_score, link
                link = next_link
            prefix_scores.append(best_score)
            backpointers.append(best_match)

        ids, end = [], len(text)
        while end:
            length, _, piece_id, _ = backpointers[end - 1]
            ids.append(piece_id)
            end -= length
        return ids[::-1]
