"""Token counting with a unigram model, using a trie to memoize Viterbi scores.

The best segmentation of a prefix does not depend on what follows it. The distinct pre-tokens of a task are
therefore inserted into a trie, each node computes its forward score once, and a pre-token's count is stored at
its terminal node. No text is shuffled.
"""

import math
from array import array
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark import Broadcast
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from specloom.llm.batches import Batches, iter_chunks, map_batches, iter_sections
from specloom.llm.corpus import to_keyed_texts
from specloom.llm.vocabularies import read_vocabulary_file

WORD_START = "▁"
MAX_TRIE_NODES = 2**20

# An out-of-vocabulary character scores this much below the rarest piece, as in SentencePiece.
_UNKNOWN_PENALTY = 10.0
_BITS_PER_CHARACTER = 21


@dataclass(frozen=True)
class UnigramModel:
    """The log probability of each piece. With ``byte_fallback``, an unknown character takes a token per UTF-8 byte."""

    scores: Mapping[str, float]
    byte_fallback: bool = True

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramModel":
        """Load the pieces and their scores from a SentencePiece model file.

        A unigram file stores log probabilities. A BPE file only ranks its pieces, so scores follow Zipf's law.
        """
        model = SentencePieceProcessor(model_proto=read_vocabulary_file(path))
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        if all(score.is_integer() for score in scores.values()):
            total = sum(1 / rank for rank in range(1, len(scores) + 1))
            scores = {
                piece: -math.log(rank * total) for rank, piece in enumerate(scores, 1)
            }
        return cls(scores, any(map(model.is_byte, ids)))


def count_tokens(
    docs: DataFrame, model: UnigramModel, max_trie_nodes: int = MAX_TRIE_NODES
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words``, and ``n_tokens`` in the most likely segmentation of its words.

    A pre-token is a whitespace-delimited word prefixed with U+2581. Ties between segmentations are broken in favour
    of the longer last piece. Null, empty and blank texts have no tokens. A task resets its trie when it reaches
    ``max_trie_nodes``, which does not affect the counts.
    """
    texts = to_keyed_texts(docs).select("doc.doc_id", "text")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_batches(
        texts,
        _count,
        "doc_id bigint, n_words bigint, n_tokens bigint",
        broadcast_model,
        max_trie_nodes,
    )


class PrefixTrie(dict):
    """Maps a word to the token count at its terminal node. Looking up a new word inserts it."""

    def __init__(self, model: UnigramModel, max_nodes: int = MAX_TRIE_NODES):
        super().__init__()
        # Index every suffix of each piece, so that the backward search stops as soon as no piece can match.
        suffix_scores = {
            piece[start:]: -math.inf
            for piece in model.scores
            for start in range(1, len(piece))
        }
        self._endings = suffix_scores | dict(model.scores)
        self._unknown_score = min(model.scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._byte_fallback = model.byte_fallback
        self._max_nodes = max_nodes
        self._restart()

    @property
    def n_nodes(self) -> int:
        """The number of scored prefixes, including the empty prefix."""
        return len(self._scores)

    def measure(self, text: str) -> tuple[int, int]:
        """Return the word count and token count of a text."""
        n_words = n_tokens = 0
        for words in map(str.split, iter_sections(text)):
            n_words += len(words)
            n_tokens += sum(map(self.__getitem__, words))
        return n_words, n_tokens

    def _restart(self) -> None:
        self.clear()
        self._children, self._scores, self._counts = (
            {},
            array("d", [0.0]),
            array("q", [0]),
        )

    def __missing__(self, word: str) -> int:
        if self.n_nodes >= self._max_nodes:
            self._restart()
        pre_token = WORD_START + word
        children = self._children
        path, node = [0], 0
        for code_point in map(ord, pre_token):
            edge = node << _BITS_PER_CHARACTER | code_point
            node = children.get(edge)
            if node is None:
                node = children[edge] = self._add_node(pre_token, path)
            path.append(node)
        self[word] = self._counts[node]
        return self._counts[node]

    def _add_node(self, pre_token: str, ancestors: list[int]) -> int:
        """Score the prefix that is one character longer than the last of ``ancestors``, and return its node."""
        scores = self._scores
        counts = self._counts
        suffix_scores = self._endings
        end = len(ancestors)
        best_score = scores[ancestors[-1]] + self._unknown_score
        backpointer = None
        for start in range(end - 1, -1, -1):
            score = suffix_scores.get(pre_token[start:end])
            if score is None:
                break
            score += scores[ancestors[start]]
            if score >= best_score:
                best_score, backpointer = score, ancestors[start]
        if backpointer is None:
            counts.append(
                counts[ancestors[-1]]
                + (len(pre_token[end - 1].encode()) if self._byte_fallback else 1)
            )
        else:
            counts.append(counts[backpointer] + 1)
        scores.append(best_score)
        return len(scores) - 1


def _count(batches: Batches, model: Broadcast, max_trie_nodes: int):
    trie = PrefixTrie(model.value, max_trie_nodes)
    for chunk in iter_chunks(batches, limit=2**22):
        yield chunk["doc_id"], *zip(*map(trie.measure, chunk["text"].to_pylist()))
