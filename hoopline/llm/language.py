"""Language identification by known words, backing off to character n-grams.

A model holds how often each known word, and each short n-gram of characters,
occurs per language. A text is scored word by word: a known word by its log
frequency in each language, any other word by the longest n-grams of it that
the model knows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopline.operators.joins import broadcast_if_small

UNDETERMINED = "und"

_WORD = re.compile(r"[^\W\d_]+")
_LONGEST_GRAM = 5
#: Longer runs of letters are no words to learn n-grams from.
_LONGEST_WORD = 40
#: Words a task keeps scores of.
_CACHED_WORDS = 200_000


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies per language; row ``i`` of ``scores`` is for the word
    or n-gram numbered ``i``. N-grams carry a space where a word ends."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    scores: np.ndarray

    def word_scores(self, word: str) -> np.ndarray:
        """Log frequency of ``word`` in each language: its own if it is
        known, or else the mean over its longest known n-grams."""
        if word in self.words:
            return self.scores[self.words[word]]
        padded = f" {word} "
        for n in range(_LONGEST_GRAM, 0, -1):
            known = [self.grams[g] for i in range(len(padded) - n + 1) if (g := padded[i : i + n]) in self.grams]
            if known and 2 * len(known) > len(padded) - n:
                return self.scores[known].mean(axis=0)
        return np.zeros(len(self.languages), np.float32)


def train_language_model(
    labelled: DataFrame, max_documents: int = 4_000, max_words: int = 20_000, max_grams: int = 40_000
) -> LanguageModel:
    """Learn from ``labelled`` (``doc_id``, ``text``, ``lang``).

    Of each language about ``max_documents`` rows are read at most, chosen by
    a hash of their id, and its ``max_words`` most frequent words and
    ``max_grams`` most frequent n-grams are kept; so the model's size has a
    bound, and a rare language loses nothing to the others. Rows with null
    text or language teach nothing; without any labelled row the model knows
    no language.
    """
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = labelled.groupBy("lang").agg((F.lit(1_000_000.0) * max_documents / F.count(F.lit(1))).alias("share"))
    sample = labelled.join(broadcast_if_small(sizes), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("share"))
    words = (
        sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("token"))
        .groupBy("lang", "token")
        .count()
    )
    padded = F.concat(F.lit(" "), F.col("token"), F.lit(" "))
    grams = F.flatten(
        F.array(
            *[
                F.transform(F.sequence(F.lit(1), F.greatest(F.length("token") + 3 - n, F.lit(1))), lambda i, n=n: F.substr(padded, i, F.lit(n)))
                for n in range(1, _LONGEST_GRAM + 1)
            ]
        )
    )
    grams = (
        words.where(F.length("token") <= _LONGEST_WORD)
        .select("lang", "count", F.explode(grams).alias("token"))
        .groupBy("lang", "token")
        .agg(F.sum("count").alias("count"))
    )
    known_words, known_grams = _most_frequent(words, max_words), _most_frequent(grams, max_grams)
    languages = sorted({lang for _, counts in known_grams for lang in counts})
    word_scores = _log_frequencies(known_words, languages)
    gram_scores = np.zeros((len(known_grams), len(languages)), np.float32)
    sizes = np.array([len(token) for token, _ in known_grams])
    for n in range(1, _LONGEST_GRAM + 1):
        of_size = np.flatnonzero(sizes == n)
        gram_scores[of_size] = _log_frequencies([known_grams[i] for i in of_size], languages)
    return LanguageModel(
        languages,
        {token: i for i, (token, _) in enumerate(known_words)},
        {token: i + len(known_words) for i, (token, _) in enumerate(known_grams)},
        np.concatenate([word_scores, gram_scores]),
    )


def _most_frequent(counts: DataFrame, most: int) -> list[tuple[str, dict[str, int]]]:
    """The ``most`` most frequent tokens of each language, with their counts in all languages."""
    by_count = Window.partitionBy("lang").orderBy(F.desc("count"), "token")
    top = counts.withColumn("place", F.row_number().over(by_count)).where(F.col("place") <= most).select("token").distinct()
    entries = F.collect_list(F.struct("lang", "count"))
    rows = counts.join(top, "token").groupBy("token").agg(F.map_from_entries(entries).alias("counts")).orderBy("token")
    return [(row.token, row.counts) for row in rows.collect()]


def _log_frequencies(known: list[tuple[str, dict[str, int]]], languages: list[str]) -> np.ndarray:
    counts = np.array([[by_lang.get(lang, 0) for lang in languages] for _, by_lang in known], np.float64)
    counts = counts.reshape(len(known), len(languages)) + 0.5
    return np.log(counts / np.maximum(counts.sum(axis=0), 1)).astype(np.float32)


def identify_language(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang`` and ``score`` (the language's probability, 0 to 1)
    for a text column. ``und`` with score 0 where the text is null or has no
    letters, or the model knows no language."""

    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = _CachedScores(model)
        for texts in batches:
            found = [scores.best(text) if text and model.languages else (UNDETERMINED, 0.0) for text in texts]
            yield pd.DataFrame(found, columns=["lang", "score"])

    # Not deterministic in name, so that a filter on the result does not evaluate it again.
    return F.pandas_udf(identify, "lang string, score double").asNondeterministic()(text)


class _CachedScores(dict):
    """Numbers the words met so far and keeps their scores by number."""

    def __init__(self, model: LanguageModel) -> None:
        super().__init__()
        self._model = model
        self._rows = np.zeros((1024, len(model.languages)))

    def __missing__(self, word: str) -> int:
        number = len(self)
        if number == len(self._rows):
            self._rows = np.concatenate([self._rows, np.zeros_like(self._rows)])
        self._rows[number] = self._model.word_scores(word)
        self[word] = number
        return number

    def best(self, text: str) -> tuple[str, float]:
        """The most probable language of ``text``, and its probability."""
        words = _WORD.findall(text.lower())
        # Number signs such as "²" pass for word characters but are no letters.
        if not any(c.isalpha() for word in words for c in word):
            return UNDETERMINED, 0.0
        total = self.total(words)
        share = np.exp(total - total.max())
        return self._model.languages[int(total.argmax())], float(1 / share.sum())

    def total(self, words: list[str]) -> np.ndarray:
        if len(self) > _CACHED_WORDS:
            self.clear()
        numbers = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return np.bincount(numbers, minlength=len(self)) @ self._rows[: len(self)] if len(words) > len(self) // 4 else self._rows[numbers].sum(axis=0)


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by a checksum of their id; a null id is not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark, data_dir: str) -> DataFrame:
    """The language of every row of ``documents``, learned from those that are
    not held out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train_language_model(documents.where(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull()))
    return documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), identify_language(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )
