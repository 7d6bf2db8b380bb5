"""Language identification by words, backing off to character n-grams.

A word that the model knows is scored by its log frequency in each language.  Any other
word is scored by its longest character n-grams that the model knows, trying shorter
ones in turn.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.common import slices, small_side

#: labelled texts of each language that the model is fitted on, about
ROWS_PER_LANGUAGE = 2_000
#: most frequent words, and n-grams of each length, that the model keeps of each language
ENTRIES = 20_000
LONGEST_GRAM = 4
UNKNOWN = "und"
MEMORY_WORDS = 300_000
_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")


def words_of(text: str | None) -> list[str]:
    return _WORD.findall(text.lower()) if text else []


def grams_of(word: str, length: int) -> list[str]:
    """Character n-grams of the word with its ends marked."""
    marked = f"<{word}>"
    return [marked[i : i + length] for i in range(len(marked) - length + 1)]


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies per language: of words under length 0, of n-grams under theirs."""

    languages: list[str]
    entries: dict[tuple[int, str], int]
    scores: np.ndarray

    @cached_property
    def scorer(self) -> Scorer:
        """Kept with the model for the life of a worker."""
        return Scorer(self)


def fit(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    rows_per_language: int = ROWS_PER_LANGUAGE,
    entries: int = ENTRIES,
) -> LanguageModel:
    """Fit a model on a sample of labelled texts, drawn by a hash of their content.

    Rows with a null text or language are left out.  ``rows_per_language`` and ``entries``
    bound the sample and the model, whatever the size of ``docs``.
    """
    labelled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    shares = small_side(
        labelled.groupBy("lang").agg((F.lit(float(rows_per_language)) / F.count("*")).alias("share"))
    )
    draw = F.shiftrightunsigned(F.xxhash64("text"), 11) / float(2**53)
    sample = labelled.join(shares, "lang").where(draw < F.col("share")).select("lang", "text")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found: dict[str, Counter] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                found.setdefault(lang, Counter()).update(words_of(text))
            rows = []
            for lang, words in found.items():
                grams: Counter = Counter()
                for word, times in words.items():
                    for length in range(1, LONGEST_GRAM + 1):
                        for gram in grams_of(word, length):
                            grams[length, gram] += times
                rows += [(lang, 0, word, times) for word, times in words.items()]
                rows += [(lang, length, gram, times) for (length, gram), times in grams.items()]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in zip(*rows, strict=True)], names=["lang", "length", "entry", "times"]
                )

    counts = (
        sample.mapInArrow(count, "lang string, length long, entry string, times long")
        .groupBy("lang", "length", "entry")
        .agg(F.sum("times").alias("times"))
    )
    best = Window.partitionBy("lang", "length").orderBy(F.desc("times"), "entry")
    kept = counts.withColumn("place", F.row_number().over(best)).where(F.col("place") <= entries)
    rows = kept.select("lang", "length", "entry", "times").toArrow().to_pylist()
    languages = sorted({row["lang"] for row in rows})
    numbers: dict[tuple[int, str], int] = {}
    for row in rows:
        numbers.setdefault((row["length"], row["entry"]), len(numbers))
    times = np.zeros((len(numbers), len(languages)))
    lengths = np.array([length for length, _ in numbers], int)
    for row in rows:
        times[numbers[row["length"], row["entry"]], languages.index(row["lang"])] = row["times"]
    scores = np.zeros(times.shape, np.float32)
    for length in np.unique(lengths):
        own = times[lengths == length] + 0.5
        scores[lengths == length] = np.log(own / own.sum(axis=0))
    return LanguageModel(languages, numbers, scores)


class Scorer:
    """Scores texts under a model; each word's row of scores is made once and kept."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.known: dict[str, int] = {}
        self.rows = np.zeros((0, len(model.languages)), np.float32)

    def _entries_of(self, word: str) -> list[int]:
        entries = self.model.entries
        whole = entries.get((0, word))
        if whole is not None:
            return [whole]
        marked = f"<{word}>"
        for length in range(LONGEST_GRAM, 0, -1):
            grams = [(length, marked[i : i + length]) for i in range(len(marked) - length + 1)]
            if found := [entries[gram] for gram in grams if gram in entries]:
                return found
        return []

    def _learn(self, words: set[str]) -> None:
        new = sorted(words.difference(self.known))
        if len(self.known) + len(new) > MEMORY_WORDS:
            self.known, self.rows, new = {}, self.rows[:0], sorted(words)
        if not new:
            return
        entries = [self._entries_of(word) for word in new]
        counts = np.fromiter(map(len, entries), np.int64, len(entries))
        flat = np.fromiter(chain.from_iterable(entries), np.int64, counts.sum())
        rows = np.zeros((len(new), self.rows.shape[1]), np.float32)
        some = np.flatnonzero(counts)
        if len(some):
            starts = (np.cumsum(counts) - counts)[some]
            rows[some] = np.add.reduceat(self.model.scores[flat], starts) / counts[some, None]
        self.known.update(zip(new, range(len(self.rows), len(self.rows) + len(new)), strict=True))
        self.rows = np.concatenate([self.rows, rows])

    def identify(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The likeliest language of each text and its share of the likelihood.

        Texts without letters, and all texts under an empty model, are ``und`` with score
        0; of equally likely languages the first by name is taken.
        """
        languages = self.model.languages
        words = [words_of(text) if languages else [] for text in texts]
        self._learn({word for found in words for word in found})
        known, results = self.known, []
        for found in words:
            if not found:
                results.append((UNKNOWN, 0.0))
                continue
            total = self.rows[[known[word] for word in found]].sum(axis=0, dtype=np.float64)
            best = int(total.argmax())
            results.append((languages[best], float(1 / np.exp(total - total[best]).sum())))
        return results


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1); only the text is read.

    Columns with the names of the added ones are replaced; null texts are ``und``.
    """
    own = [c for c in docs.columns if c not in ("lang_pred", "score")]
    rows = docs.select(F.struct(*own).alias("doc"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by its entries

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = shared.value.scorer
        for batch in slices(batches):
            found = scorer.identify(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], pa.array([x for x, _ in found], pa.string()), pa.array([y for _, y in found], pa.float64())],
                names=["doc", "lang_pred", "score"],
            )

    schema = f"doc {rows.schema['doc'].dataType.simpleString()}, lang_pred string, score double"
    return rows.mapInArrow(run, schema).select("doc.*", "lang_pred", "score")
