"""Number of tokens of each text under a unigram vocabulary, without building the tokens.

The best segmentation has the highest sum of piece scores. An Aho-Corasick automaton lists all pieces in a
word, and one pass over their ends keeps the best score and its number of pieces. Ties are settled as
tokenizers do: pieces are tried by their start, and a later one must be strictly better, so the one that
starts first stays. A character that no piece covers scores 10 below the worst piece and counts as its
bytes. No piece goes on behind a word into a space or line break, so texts are counted word by word and
words met before are looked up.

Odd input: null and empty texts have no tokens; very long texts are counted whole; repeated rows give
repeated counts; other columns are carried along untouched.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
#: Words remembered by a task; beyond it the memory starts anew.
REMEMBERED = 400_000
_SPACE = "▁"
_UNKNOWN_BELOW = 10.0


def read_pieces(path: str) -> dict[str, float]:
    """Scores of the ordinary pieces of a SentencePiece model file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size()) if not any(test(i) for test in special)}


class TokenCounter(dict):
    """Number of tokens by word; a missing word is counted and remembered."""

    def __init__(self, pieces: dict[str, float]):
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(pieces.values()) - _UNKNOWN_BELOW
        inner = any(_SPACE in piece.lstrip(_SPACE) or "\n" in piece for piece in pieces)
        self.words = re.compile(r"(?s).+" if inner else rf"{_SPACE}*[^{_SPACE}\n]+|{_SPACE}+|\n")

    def __missing__(self, word: str) -> int:
        ends: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, piece in self.automaton.iter(word):
            ends[end].append(piece)
        best = [(0.0, 0)]
        for end, pieces in enumerate(ends):
            top = None
            pieces.sort(key=lambda piece: -piece[0])  # the earliest start first
            for length, score in pieces:
                before = best[end + 1 - length]
                if top is None or before[0] + score > top[0]:
                    top = (before[0] + score, before[1] + 1)
            if not pieces or pieces[-1][0] != 1:
                before = best[end]
                if top is None or before[0] + self.unknown > top[0]:
                    top = (before[0] + self.unknown, before[1] + len(word[end].encode("utf-8", "replace")))
            best.append(top)
        self[word] = best[-1][1]
        return best[-1][1]

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if len(self) > REMEMBERED:
            self.clear()
        return sum(map(self.__getitem__, self.words.findall(_SPACE + text.replace(" ", _SPACE))))


def count_tokens(docs: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """Rows (doc, n_tokens): the document's row as it was, and its number of tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    rows = docs.select(F.struct(*docs.columns).alias("doc"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(shared.value)
        for batch in batches:
            numbers = [counter.count(text.as_py()) for text in batch.column("doc").field("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(numbers, pa.int64())], names=["doc", "n_tokens"])

    return rows.mapInArrow(count, f"doc {rows.schema['doc'].dataType.simpleString()}, n_tokens long")


def tokens_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of tokens under the vocabulary in the folder that TOKENIZER_DIR names."""
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    return count_tokens(read_table(spark, folder, "documents").select("doc_id", "text"), pieces).select("doc.doc_id", "n_tokens")
