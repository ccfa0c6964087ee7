"""Language of documents by a linear-chain conditional random field over their words.

Every word of a line gets a distribution over the learned languages from its
affixes, character n-grams and whole form, and from its neighbours through
learned transitions, so switches inside a text are followed.  A document's
language is the one with the largest share of its words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.bpe import text_blocks
from ledgerlens.llm.storage import materialize, read_table

UNDETERMINED = "und"
WORDS = re.compile(r"[^\W\d_]+")
FEATURE_BITS = 18
LONGEST_GRAM = 4
REMEMBERED_WORDS = 150_000
# Longer lines are learned in parts of this length.
TRAINING_WORDS = 100
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs ``word number, feature number``: n-grams with word boundaries, and the whole word.

    N-grams that hold a boundary mark are the word's affixes.
    """
    marked = [f"^{w}$" for w in words]
    sizes = np.fromiter(map(len, marked), dtype=np.int64, count=len(marked))
    codes = np.frombuffer("".join(marked).encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), sizes)
    owners, features = [], []
    value = np.zeros(len(codes), dtype=np.uint64)
    for n in range(1, LONGEST_GRAM + 1):
        size = max(0, len(codes) - n + 1)
        value = (value[:size] + codes[n - 1:]) * MULTIPLIER
        inside = owner[:size] == owner[n - 1:]
        owners.append(owner[:size][inside])
        features.append(value[inside] + np.uint64(n))
    if len(codes):
        first = np.cumsum(sizes) - sizes
        place = (np.arange(len(codes)) - first[owner]).astype(np.uint64)
        owners.append(np.arange(len(words)))
        features.append(np.add.reduceat(codes * (2 * place + np.uint64(1)) * (place + MULTIPLIER), first))
    mixed = np.concatenate(features) * MULTIPLIER
    return np.concatenate(owners), (mixed >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def forward_backward(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of every word, and expected counts of each transition.

    ``scores`` holds the words of all sequences one after another.  All
    sequences advance together, one word a step.
    """
    states = scores.shape[1]
    lengths = lengths[lengths > 0]
    starts = (np.cumsum(lengths) - lengths)[np.argsort(-lengths, kind="stable")]
    running = np.cumsum(np.bincount(lengths, minlength=1)[::-1])[::-1][1:]
    weights = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf))
    links = np.exp(transitions - transitions.max())
    forward, backward = np.empty_like(weights), np.empty_like(weights)
    state = np.full((len(starts), states), 1 / states)
    for step, active in enumerate(running):
        at = starts[:active] + step
        state = (state[:active] @ links if step else state) * weights[at]
        state /= state.sum(axis=1, keepdims=True)
        forward[at] = state
    state = np.ones((len(starts), states))
    for step in range(len(running) - 1, -1, -1):
        at = starts[:running[step]] + step
        backward[at] = state[:running[step]]
        previous = (weights[at] * state[:running[step]]) @ links.T
        state[:running[step]] = previous / previous.sum(axis=1, keepdims=True)
    labels = forward * backward
    labels /= labels.sum(axis=1, keepdims=True)
    follows = np.ones(len(scores), dtype=bool)
    follows[starts] = False
    before, after = forward[:-1][follows[1:]], (weights * backward)[follows]
    after = after / ((before @ links) * after).sum(axis=1, keepdims=True)
    return labels, before.T @ after * links


@dataclass
class LanguageModel:
    """Feature weights and transition scores of the learned languages."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, words: list[str]) -> np.ndarray:
        owner, feature = word_features(words)
        return np.stack([np.bincount(owner, w[feature], minlength=len(words)) for w in self.weights.T], axis=1)


def train(texts: list[tuple[str, str]], turns: int = 30, rate: float = 0.3, seed: int = 7) -> LanguageModel:
    """Fit the field to ``(text, language)`` pairs by adaptive gradient steps.

    Every line is a sequence in its document's language.  Each is followed by
    a line of another document drawn at random, so that the transitions learn
    how languages switch.
    """
    languages = sorted({language for _, language in texts})
    lines = [(words[at:at + TRAINING_WORDS], languages.index(language)) for text, language in texts
             for line in text.lower().split("\n") for words in [WORDS.findall(line)]
             for at in range(0, len(words), TRAINING_WORDS)]
    draw = np.random.default_rng(seed).permutation(len(lines)).tolist()
    sequences = [pair for i, j in enumerate(draw) for pair in (lines[i], lines[j])]
    lengths = np.array([len(words) for words, _ in sequences], dtype=np.int64).reshape(-1, 2).sum(axis=1)
    number: dict[str, int] = {}
    word = np.array([number.setdefault(w, len(number)) for words, _ in sequences for w in words], dtype=np.int64)
    truth = np.repeat([label for _, label in sequences], [len(words) for words, _ in sequences]).astype(np.int64)
    states = len(languages)
    model = LanguageModel(languages, np.zeros((1 << FEATURE_BITS, states)), np.zeros((states, states)))
    if not len(word):
        return model
    owner, feature = word_features(list(number))
    follows = np.ones(len(word), dtype=bool)
    follows[np.cumsum(lengths) - lengths] = False
    seen = np.bincount(truth[:-1][follows[1:]] * states + truth[follows], minlength=states ** 2).reshape(states, states)
    squares, link_squares = np.full_like(model.weights, 1e-8), np.full_like(model.transitions, 1e-8)
    for _ in range(turns):
        scores = np.stack([np.bincount(owner, w[feature], minlength=len(number)) for w in model.weights.T], axis=1)
        labels, links = forward_backward(scores[word], lengths, model.transitions)
        labels[np.arange(len(word)), truth] -= 1
        slope = np.stack([np.bincount(feature, np.bincount(word, e, minlength=len(number))[owner],
                                      minlength=1 << FEATURE_BITS) for e in labels.T], axis=1) / len(word)
        squares += slope ** 2
        model.weights -= rate * slope / np.sqrt(squares)
        slope = (links - seen) / len(word)
        link_squares += slope ** 2
        model.transitions -= rate * slope / np.sqrt(link_squares)
    model.weights = model.weights.astype(np.float32)
    return model


def label_documents(texts: list[str | None], model: LanguageModel, known: dict[str, int], table: list[np.ndarray],
                    ) -> tuple[list[str], np.ndarray]:
    """Language and its share of the words for each text; ``known`` and ``table`` remember word scores."""
    lines = [[words for line in (t or "").lower().split("\n") if (words := WORDS.findall(line))] for t in texts]
    words = [w for ls in lines for line in ls for w in line]
    missing = list({w for w in words if w not in known})
    kept = max(0, REMEMBERED_WORDS - len(known))
    first = len(known)
    known.update((w, first + i) for i, w in enumerate(missing))
    table[0] = np.concatenate([table[0], model.scores(missing)]) if missing else table[0]
    number = np.fromiter(map(known.__getitem__, words), dtype=np.int64, count=len(words))
    lengths = np.array([len(line) for ls in lines for line in ls], dtype=np.int64)
    labels, _ = forward_backward(table[0][number], lengths, model.transitions)
    for word in islice(missing, kept, None):
        del known[word]
    table[0] = table[0][:first + kept]
    sizes = np.array([sum(map(len, ls)) for ls in lines], dtype=np.int64)
    document = np.repeat(np.arange(len(texts)), sizes)
    shares = np.stack([np.bincount(document, p, minlength=len(texts)) for p in labels.T], axis=1)
    shares = shares / np.maximum(sizes, 1)[:, None]
    lettered = [any(c.isalpha() for line in ls for w in line for c in w) for ls in lines]
    best = shares.argmax(axis=1)
    names = [model.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered)]
    return names, np.where(lettered, np.clip(shares.max(axis=1), 0, 1), 0.0)


def predict(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, lang_pred, score`` for every row, from the whole text alone.

    A null text, or one without letters, is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        table = [np.zeros((0, len(shared.value.languages)))]
        for batch in batches:
            done = 0
            for texts in text_blocks(batch.column(1)):
                names, scores = label_documents(texts, shared.value, known, table)
                yield pa.record_batch([batch.column(0).slice(done, len(texts)), pa.array(names, pa.string()),
                                       pa.array(scores, pa.float64())], names=["id", "lang_pred", "score"])
                done += len(texts)

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, "id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """True for the quarter of the documents that training never sees."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def labelled_sample(docs: DataFrame, per_language: int = 150) -> list[tuple[str, str]]:
    """Up to ``per_language`` training texts of every labelled language, chosen by a hash of their ids."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
              .select("doc_id", "lang").withColumn("turn", F.row_number().over(order))
              .where(F.col("turn") <= per_language).select("doc_id"))
    rows = docs.join(chosen, "doc_id", "left_semi").select("doc_id", "text", "lang").orderBy("doc_id", "text").collect()
    return [(r.text, r.lang) for r in rows if r.text is not None and r.lang is not None]


def learn(docs: DataFrame) -> LanguageModel:
    """A model trained on a bounded labelled sample of ``docs``; without labels it knows no language."""
    model = train(labelled_sample(docs))
    return model if model.languages else LanguageModel([UNDETERMINED], np.zeros((1 << FEATURE_BITS, 1)), np.zeros((1, 1)))


def identify_languages(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every document, learned from a bounded labelled sample of ``docs``."""
    return predict(docs, learn(docs)).select(F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"),
                                             "lang_pred", "score")


def keep_identified(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text has a language; texts that are null or without letters go.

    The text alone decides, so rows are matched by its hash and not by their ids, which may repeat.
    """
    text_key = F.xxhash64("text")
    rejected = predict(docs.withColumn("_key", text_key), learn(docs), id_col="_key").where(
        F.col("lang_pred") == UNDETERMINED).select(F.col("id").alias("_rejected")).distinct()
    return docs.join(materialize(rejected, "texts-without-language"), text_key == F.col("_rejected"), "left_anti")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    return identify_languages(read_table(spark, folder, "documents"))
