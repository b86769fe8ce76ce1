"""Quality rules: counts over each document, and a line labeller for boilerplate.

A linear-chain conditional random field labels the lines of a document as content
or boilerplate.  Viterbi decoding finds the most likely labels together, so a single
odd line between content lines stays content.  A document is kept when enough of its
words stand in content lines.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recwright.llm.flat import RangeHash, Words, runs, text_buffer
from recwright.session import ship_library

WINDOW = 5  # words in a window that counts as repeated
MIN_WORDS = 10
MOST_REPEATED_PERCENT = 20

_IS = {name: np.isin(np.arange(256), list(chars)) for name, chars in
       {"rule": b"#*$%&|<>", "mark": b"#*$%&|<>!{}[]=~^_\\", "upper": bytes(range(65, 91)), "digit": b"0123456789"}.items()}
FEATURES = ("constant", "marks", "capitals", "digits", "word repeated at once", "line seen before", "length", "very short")


@dataclass(frozen=True)
class LineModel:
    """Weights for 'content' against 'boilerplate' of a line, and for a change of label between lines."""

    weights: tuple[float, ...] = (1.0,) + (0.0,) * (len(FEATURES) - 1)
    to_content: float = 0.0
    to_boilerplate: float = 0.0


class Lines:
    """Counts per text, and features of each line that has a word."""

    def __init__(self, texts: pa.Array):
        data, offsets = text_buffer(texts)
        words = Words(data, offsets)
        count = len(offsets) - 1
        total = lambda flags: np.r_[0, np.cumsum(flags)]
        points = total((data & 0xC0) != 0x80)
        per_word = points[words.end] - points[words.start]
        self.n_words = np.diff(words.first)
        self.word_chars = np.diff(total(per_word)[words.first])
        self.n_symbols = np.diff(total(_IS["rule"][data])[offsets])

        breaks = np.flatnonzero(data == 10)
        start, end = np.sort(np.r_[offsets[:-1], breaks + 1]), np.sort(np.r_[breaks, offsets[1:]])
        text = np.repeat(np.arange(count), np.diff(np.searchsorted(breaks, offsets)) + 1)
        first, last = np.searchsorted(words.start, start), np.searchsorted(words.start, end)
        full = last > first
        start, end, self.text, first, last = start[full], end[full], text[full], first[full], last[full]
        seen = self._later_copies(RangeHash(data).of(start, end), self.text)
        self.n_dup_lines = np.bincount(self.text[seen], minlength=count)
        self.words = last - first

        again = np.zeros(len(words.start) + 1, np.int64)
        if len(words.start) >= WINDOW:
            grams = RangeHash(words.hash).grams(WINDOW)
            owner = np.repeat(np.arange(count), self.n_words)
            at = np.flatnonzero(owner[: len(grams)] == owner[WINDOW - 1:])
            keys = grams[at] + owner[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            order = np.argsort(keys)
            same = keys[order[1:]] == keys[order[:-1]]
            hit = at[order[np.r_[same, False] | np.r_[False, same]]]
            again[hit] += 1
            again -= np.bincount(hit + WINDOW, minlength=len(again))
        self.n_repeat_words = np.diff(total(np.cumsum(again)[:-1] > 0)[words.first])

        size = np.maximum(1, end - start)
        share = lambda flags: (lambda t: (t[end] - t[start]) / size)(total(flags[data]))
        stutter = total(np.r_[False, words.hash[1:] == words.hash[:-1]][: len(words.start)])
        self.features = np.stack([
            np.ones(len(start)), 4 * share(_IS["mark"]), 2 * share(_IS["upper"]), 2 * share(_IS["digit"]),
            (stutter[last] - stutter[np.minimum(first + 1, last)]) / self.words, seen,
            np.log1p(self.words) / 4, self.words < 3], axis=1)

    @staticmethod
    def _later_copies(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
        order = np.lexsort((hashes, text))
        later = np.zeros(len(hashes), bool)
        later[order[1:]] = (hashes[order[1:]] == hashes[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
        return later


def label_lines(scores: list[float], text: list[int], model: LineModel) -> list[bool]:
    """Viterbi decoding of all texts in a row: whether each line is content.

    With two labels, one number per line is enough: by how much the best labelling
    that ends in content beats the best one that ends in boilerplate.
    """
    leads: list[float] = []
    lead, previous = 0.0, None
    for score, owner in zip(scores, text):
        if owner == previous:
            lead = score + max(lead, model.to_content) - max(lead + model.to_boilerplate, 0.0)
        else:
            lead, previous = score, owner
        leads.append(lead)
    labels = [False] * len(scores)
    following, next_label = None, False
    for at in range(len(scores) - 1, -1, -1):
        if text[at] != following:
            next_label, following = leads[at] >= 0, text[at]
        elif next_label:
            next_label = leads[at] >= model.to_content
        else:
            next_label = leads[at] + model.to_boilerplate > 0
        labels[at] = next_label
    return labels


def fit_lines(features: list[np.ndarray], content: list[bool], steps: int = 150, rate: float = 0.1,
              penalty: float = 1e-3) -> LineModel:
    """Maximum likelihood weights from documents whose lines all have the label of the document."""
    if not features or len(set(content)) < 2:
        return LineModel()
    length = np.array([len(x) for x in features])
    x = np.zeros((len(features), length.max(), len(FEATURES)))
    for row, lines in zip(x, features):
        row[: len(lines)] = lines
    here = np.arange(x.shape[1]) < length[:, None]
    label = np.array(content, float)
    balance = np.where(label > 0, 0.5 / label.mean(), 0.5 / (1 - label.mean()))[:, None] * here / here.sum()
    theta, momentum, scale = np.zeros(len(FEATURES) + 2), 0.0, 0.0
    for step in range(1, steps + 1):
        score, (enter, leave) = x @ theta[:-2], theta[-2:]
        forward, backward = np.zeros(score.shape), np.zeros(score.shape)
        forward[:, 0] = score[:, 0]
        for t in range(1, score.shape[1]):
            before = forward[:, t - 1]
            forward[:, t] = score[:, t] + np.logaddexp(before, enter) - np.logaddexp(before + leave, 0)
        for t in range(score.shape[1] - 2, -1, -1):
            after = backward[:, t + 1] + score[:, t + 1]
            backward[:, t] = np.where(here[:, t + 1], np.logaddexp(after, leave) - np.logaddexp(after + enter, 0), 0)
        lead = forward + backward
        chance = 1 / (1 + np.exp(-lead))
        # of a change of label between a line and the next
        now, after = forward[:, :-1], (score + backward)[:, 1:]
        whole = np.logaddexp(np.logaddexp(now + after, 0), np.logaddexp(enter + after, now + leave))
        pair = balance[:, 1:]
        gradient = np.r_[np.einsum("st,stf->f", balance * (label[:, None] - chance), x),
                         -(pair * np.exp(enter + after - whole)).sum(), -(pair * np.exp(now + leave - whole)).sum()]
        gradient -= penalty * theta
        momentum = 0.9 * momentum + 0.1 * gradient
        scale = 0.99 * scale + 0.01 * gradient ** 2
        theta = theta + rate * momentum / (1 - 0.9 ** step) / (np.sqrt(scale / (1 - 0.99 ** step)) + 1e-8)
    return LineModel(tuple(map(float, theta[:-2])), float(theta[-2]), float(theta[-1]))


def run_start(count: int, most: int, draw: int) -> int:
    """Where a run of ``most`` of ``count`` lines starts; the first and last lines are drawn as often as others."""
    return max(0, min(draw % max(1, count + most - 1) - most + 1, count - most))


def train_line_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     quality_col: str = "quality", most_docs: int = 1000, most_lines: int = 60) -> LineModel:
    """A line model from labelled documents (1 good, 0 bad).

    It is fitted on at most ``most_docs`` documents of each label, those with the
    smallest hashed ids, and on a run of at most ``most_lines`` lines of each, from a
    hashed position on.  Without documents of both labels, every line counts as content.
    """
    ship_library(docs.sparkSession)

    @F.arrow_udf("array<double>")
    def lines(texts: pa.Array, draws: pa.Array) -> pa.Array:
        found = []
        for part in runs([pa.RecordBatch.from_arrays([texts, draws], names=["text", "draw"])], "text"):
            x = Lines(part.column("text"))
            first = np.searchsorted(x.text, np.arange(len(x.n_words) + 1)).tolist()
            for a, b, draw in zip(first[:-1], first[1:], part.column("draw").to_pylist()):
                a += run_start(b - a, most_lines, draw)
                found.append(x.features[a: min(b, a + most_lines)].ravel())
        return pa.array(found, pa.list_(pa.float64()))

    picked = labels.filter(F.col(quality_col).isin(0, 1) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(quality_col).alias("good"), F.xxhash64(id_col).alias("draw"))
    chosen = picked.filter("good = 1").orderBy("draw", "id").limit(most_docs).unionByName(
        picked.filter("good = 0").orderBy("draw", "id").limit(most_docs))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
            .select("id", "good", "draw", lines("text", "draw").alias("lines")).orderBy("draw", "id").limit(2 * most_docs).collect())
    rows = [r for r in rows if r["lines"]]
    return fit_lines([np.reshape(r["lines"], (-1, len(FEATURES))) for r in rows], [r["good"] == 1 for r in rows])


def quality(text: Column, model: LineModel) -> Column:
    """The counts of a text, and ``content_share``, the share of its words in content lines.

    A null text counts as empty; without words the share is 0.
    """

    @F.arrow_udf("struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, "
                 "n_repeat_words: bigint, content_share: double>")
    def measured(texts: pa.Array) -> pa.Array:
        parts = []
        for part in runs([pa.RecordBatch.from_arrays([texts], names=["text"])], "text"):
            x = Lines(part.column(0))
            labels = label_lines((x.features @ np.array(model.weights)).tolist(), x.text.tolist(), model)
            content = np.bincount(x.text, x.words * np.array(labels, float), len(x.n_words))
            counts = [x.n_words, x.word_chars, x.n_symbols, x.n_dup_lines, x.n_repeat_words]
            parts.append(pa.StructArray.from_arrays(
                [*(pa.array(c.astype(np.int64)) for c in counts), pa.array(content / np.maximum(1, x.n_words))],
                names=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content_share"]))
        return pa.concat_arrays(parts)

    return measured(text)


def judge_documents(docs: DataFrame, model: LineModel, text_col: str = "text", least_content: float = 0.5) -> DataFrame:
    """``docs`` with the columns of :func:`quality`, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 10 words, or over a fifth of the words in 5-word windows
    that the text has twice.  Others are kept from a content share of ``least_content``
    on.  Input columns of the same names are replaced.
    """
    ship_library(docs.sparkSession)
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content_share", "base_failed", "kept"]
    packed = docs.select(F.struct(*[c for c in docs.columns if c not in added]).alias("doc"),
                         quality(F.col(text_col), model).alias("found"))
    out = packed.select("doc.*", "found.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return out.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("content_share") >= least_content))
