"""Token counts of a unigram tokenizer, without building the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word; dynamic programming
over the word's positions carries the best score and its number of pieces.  Ties are
resolved as the ``tokenizers`` library does: for equal scores the piece that starts
first, the longest, wins.  Characters outside the vocabulary are unknown pieces at a
penalty, and neighbouring unknown characters count as one piece.
"""

from __future__ import annotations

import math
import re

import ahocorasick
from pyspark.sql import DataFrame

from fleetcast.llm.batches import map_texts

WORD_START = "▁"
UNKNOWN_PENALTY = 10.0
CACHE_WORDS = 400_000

#: White space as Unicode defines it; Python's own set also has the separators U+001C to U+001F.
_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def load_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """Pieces of a SentencePiece model with log-probabilities that follow Zipf's law by rank.

    Merge-based models order their pieces by frequency but hold no probabilities; the
    rank gives them.  Control and byte pieces are left out.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / r for r in range(1, len(ids) + 1)))
    return [(model.id_to_piece(i), -math.log(rank) - total) for rank, i in enumerate(ids, 1)]


class PieceCounter:
    """Counts the best segmentation's pieces of words, keeping the counts of recent words."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece:
                self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min((score for _, score in vocabulary), default=0.0) - UNKNOWN_PENALTY
        self.known: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """Pieces of one word, which includes its start mark."""
        best, count, unknown_end = [0.0] * (len(word) + 1), [0] * (len(word) + 1), [False] * (len(word) + 1)
        matches = self.pieces.iter(word)
        match = next(matches, None)
        for end in range(1, len(word) + 1):
            top, pieces, single = -math.inf, 0, False
            while match and match[0] == end - 1:  # the longest first: it starts first
                length, score = match[1]
                single |= length == 1
                if best[end - length] + score > top:
                    top, pieces = best[end - length] + score, count[end - length] + 1
                match = next(matches, None)
            if not single and best[end - 1] + self.unknown > top:
                top, pieces = best[end - 1] + self.unknown, count[end - 1] + (not unknown_end[end - 1])
                unknown_end[end] = True
            best[end], count[end] = top, pieces
        return count[-1]

    def count_text(self, text: str | None) -> int:
        """Pieces of a text: the sum over its words, each marked at its start."""
        known, total = self.known, 0
        for word in _SPACE.split(text or ""):
            if word:
                n = known.get(word)
                if n is None:
                    if len(known) >= CACHE_WORDS:
                        known.clear()
                    n = known[word] = self.count_word(WORD_START + word)
                total += n
        return total


_counters: dict[int, PieceCounter] = {}


def count_pieces(docs: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """``doc_id``, ``n_tokens`` of every row's whole text under a unigram vocabulary.

    Empty and missing texts have 0 tokens; repeated rows give repeated results.
    """
    key = hash(tuple(vocabulary))

    def scan(texts: list[str | None]) -> list[list[int]]:
        if key not in _counters:
            _counters[key] = PieceCounter(vocabulary)
        return [[_counters[key].count_text(t) for t in texts]]

    return map_texts(docs, scan, "n_tokens long")
