"""Count tokens under a unigram vocabulary without making the tokens."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SPACE = "▁"  # stands for a space in the vocabulary


def piece_scores(model_file: str) -> dict[str, float]:
    """The ordinary pieces of a SentencePiece model with their scores."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    plain = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)))
    return {model.id_to_piece(i): model.get_score(i) for i in plain}


@dataclass
class UnigramCounter:
    """The best segmentation's number of pieces, by the rules of a unigram tokenizer:

    each space starts a new word and belongs to it; a text gets a space in front unless it has one;
    among equal scores the segmentation whose last piece is longest wins, at every place of a word;
    a character that is no piece scores ten below the worst piece and counts as its UTF-8 bytes.
    """

    scores: dict[str, float]
    remember: int = 300_000
    counts: dict[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.matcher = ahocorasick.Automaton()
        for piece, score in self.scores.items():
            self.matcher.add_word(piece, (len(piece), score))
        self.matcher.make_automaton()
        self.unknown = min(self.scores.values()) - 10.0

    def word(self, word: str) -> int:
        """Count one word by dynamic programming: per place the best score and its piece count."""
        score, count = [0.0] + [float("-inf")] * len(word), [0] * (len(word) + 1)
        done = 0

        def unknown_until(end: int) -> None:
            # before a place is left, its last character may have to stand alone as bytes
            nonlocal done
            while done < end:
                done += 1
                if word[done - 1] not in self.scores and score[done - 1] + self.unknown > score[done]:
                    score[done] = score[done - 1] + self.unknown
                    count[done] = count[done - 1] + len(word[done - 1].encode("utf-8", "surrogatepass"))

        for last, (length, own) in self.matcher.iter(word):  # by end; at one end the longest first
            unknown_until(last)
            total = score[last + 1 - length] + own
            if total > score[last + 1]:
                score[last + 1], count[last + 1] = total, count[last + 1 - length] + 1
        unknown_until(len(word))
        return count[-1]

    def text(self, text: str | None) -> int:
        if not text:
            return 0
        total, counts = 0, self.counts
        for word in text.replace(_SPACE, " ").removeprefix(" ").split(" "):
            n = counts.get(word)
            if n is None:
                if len(counts) >= self.remember:
                    counts.clear()
                n = counts[word] = self.word(_SPACE + word)
            total += n
        return total


def count_tokens(docs: DataFrame, scores: dict[str, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, n_tokens and n_chars of the whole text.  Null and empty texts
    count 0; repeated rows get equal counts; other columns are ignored."""
    made: list[UnigramCounter] = []

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not made:
            made.append(UnigramCounter(scores))
        for b in batches:
            counts = [made[0].text(t.as_py()) for t in b.column(1)]
            chars = pc.fill_null(pc.utf8_length(b.column(1)), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(counts, pa.int64()), chars], ["id", "n_tokens", "n_chars"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    return rows.mapInArrow(count, f"id {kind}, n_tokens bigint, n_chars bigint").withColumnRenamed("id", id_col)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How many tokens every document makes under the piece vocabulary, read as a unigram model."""
    scores = piece_scores(f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), scores)
