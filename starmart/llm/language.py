"""Language identification by interpolated Kneser-Ney character models.

Each language has a model of the characters of its words. The languages'
n-grams share sorted hash arrays, so one lookup serves all of them. A text
gets the language with the lowest cross-entropy per character. It is rejected
when even that is beyond what texts of known languages show under their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.text_arrays import text_slices, words

ORDER = 4
DISCOUNT = 0.75
UNKNOWN = "und"

# A text is rejected beyond this many times the largest deviation seen among the calibration texts.
TOLERANCE = 1.5

# A language's tables for n-grams of one length: hashes with probabilities, and contexts with back-off weights.
TABLE_TYPES = {"grams": np.uint64, "p": np.float64, "contexts": np.uint64, "backoff": np.float64}

# Odd factors of the characters' places in an n-gram's hash.
FACTORS = np.random.default_rng(7).integers(1, 1 << 63, ORDER, np.uint64) | np.uint64(1)


class Level(NamedTuple):
    """N-grams and contexts of one length: sorted hashes, and logarithms for each language (NaN: never seen)."""

    grams: np.ndarray
    log_p: np.ndarray
    contexts: np.ndarray
    log_backoff: np.ndarray


class LanguageModel(NamedTuple):
    """``levels`` from the longest n-grams to single characters, and what calibrates the rejection.

    ``usual`` is the cross-entropy of a language's own texts, and ``limit``
    how far a text may deviate from it.
    """

    languages: list[str]
    levels: list[Level]
    log_unseen: float
    usual: np.ndarray
    limit: np.ndarray


def gram_hashes(listed: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each character of each word and its end: hashes of the n-grams ending there (by length) and of their contexts.

    The last result is the number of characters, ends included, of each word.
    """
    sizes = np.fromiter(map(len, listed), np.int64, len(listed)) + 1
    before = "\0" * (ORDER - 1)
    codes = np.frombuffer("".join(f"{before}{w}\0" for w in listed).encode("utf-32-le"), np.uint32).astype(np.uint64)
    starts = np.cumsum(sizes + ORDER - 1) - sizes
    at = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    grams = np.empty((ORDER, len(at)), np.uint64)
    own = codes[at] * FACTORS[0]
    total = own
    for k in range(ORDER):
        if k:
            total = total + (codes[at - k] + np.uint64(1)) * FACTORS[k]
        grams[k] = total
    return grams, grams - own, sizes


def kneser_ney(listed: list[str], counts: np.ndarray, alphabet: int) -> list[tuple[np.ndarray, ...]]:
    """From single characters up: sorted n-gram hashes with probabilities, and context hashes with back-off weights."""
    grams, contexts, sizes = gram_hashes(listed)
    weight = np.repeat(counts, sizes).astype(float)
    distinct = []  # for each length: sorted hashes, one position of each, number of each
    for k in range(ORDER):
        keys, first, inverse = np.unique(grams[k], return_index=True, return_inverse=True)
        distinct.append([keys, first, np.bincount(inverse, weight)])
    for k in range(ORDER - 1):  # shorter n-grams count the different characters seen before them
        longer = grams[k][distinct[k + 1][1]]
        distinct[k][2] = np.bincount(np.searchsorted(distinct[k][0], longer), minlength=len(distinct[k][0])).astype(float)
    out, lower, lower_keys = [], None, None
    for k, (keys, first, number) in enumerate(distinct):
        context, group = np.unique(contexts[k][first], return_inverse=True)
        total, followers = np.bincount(group, number), np.bincount(group)
        backoff = DISCOUNT * followers / total
        below = 1 / alphabet if k == 0 else lower[np.searchsorted(lower_keys, grams[k - 1][first])]
        p = np.maximum(number - DISCOUNT, 0) / total[group] + backoff[group] * below
        out.append((keys, p, context, backoff))
        lower, lower_keys = p, keys
    return out


def merged_levels(models: list[list[tuple[np.ndarray, ...]]]) -> list[Level]:
    """The languages' tables side by side, longest n-grams first."""

    def together(k: int, keys: int, values: int) -> tuple[np.ndarray, np.ndarray]:
        every = np.unique(np.concatenate([m[k][keys] for m in models]))
        table = np.full((len(every), len(models)), np.nan, np.float32)
        for i, m in enumerate(models):
            table[np.searchsorted(every, m[k][keys]), i] = np.log(m[k][values])
        return every, table

    return [Level(*together(k, 0, 1), *together(k, 2, 3)) for k in reversed(range(ORDER))]


def looked_up(keys: np.ndarray, table: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Rows of ``table`` for the wanted hashes; NaN where a hash is missing."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    rows = table[at]
    rows[keys[at] != wanted] = np.nan
    return rows


def word_losses(listed: list[str], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Negative log-likelihood of each word under each language, and the characters it counts for."""
    grams, contexts, sizes = gram_hashes(listed)
    loss = np.zeros((grams.shape[1], len(model.languages)), np.float32)
    missing = np.ones(loss.shape, bool)
    for k, level in zip(reversed(range(ORDER)), model.levels, strict=True):
        left = np.flatnonzero(missing.any(axis=1))
        if not len(left):
            break
        log_p = looked_up(level.grams, level.log_p, grams[k][left])
        backoff = np.nan_to_num(looked_up(level.contexts, level.log_backoff, contexts[k][left]))
        seen = ~np.isnan(log_p)
        loss[left] -= np.where(missing[left], np.where(seen, log_p, backoff), 0)
        missing[left] &= ~seen
    loss[missing] -= model.log_unseen
    ends = np.cumsum(sizes)
    return np.add.reduceat(loss, ends - sizes, dtype=np.float64), sizes


def cross_entropies(texts: list[str], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Loss per character of each text under each language, and the number of characters (0: no letters)."""
    values, numbers, bounds = words([t.lower() for t in texts])
    if not len(values):
        return np.zeros((len(texts), len(model.languages))), np.zeros(len(texts), np.int64)
    losses, sizes = word_losses([v.decode() for v in values.to_pylist()], model)
    chars = np.diff(np.append(0, np.cumsum(sizes[numbers]))[bounds])
    per_text = np.empty((len(texts), len(model.languages)))
    for i in range(len(model.languages)):
        per_text[:, i] = np.diff(np.append(0, np.cumsum(losses[numbers, i]))[bounds])
    return per_text / np.maximum(chars, 1)[:, None], chars


def judged(texts: list[str], model: LanguageModel) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Language, score, cross-entropy and whether the text is accepted, for each text."""
    n = len(texts)
    if not model.languages:
        return [UNKNOWN] * n, np.zeros(n), np.zeros(n), np.zeros(n, bool)
    entropy, chars = cross_entropies(texts, model)
    best = entropy.argmin(axis=1)
    lowest = entropy[np.arange(n), best]
    evidence = np.minimum(chars, 100)[:, None]
    score = np.where(chars > 0, 1 / np.exp(np.maximum((lowest[:, None] - entropy) * evidence, -700)).sum(axis=1), 0.0)
    accepted = (chars > 0) & ((lowest - model.usual[best]) * np.sqrt(chars) <= model.limit[best])
    return [model.languages[b] if c else UNKNOWN for b, c in zip(best, chars, strict=True)], score, lowest, accepted


def _batches(model: LanguageModel, docs: DataFrame):
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the texts it was fitted to

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, tuple]]:
        for batch in batches:
            for first, texts in text_slices(batch.column("text").to_pylist()):
                yield batch.slice(first, len(texts)), judged(texts, shared.value)

    return run


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of every whole text: ``doc_id``, ``lang_pred``, ``score`` (0 to 1), ``cross_entropy`` and ``accepted``.

    A text that is null or has no letters is ``und`` with score zero and is
    not accepted. Texts that fit no language still get the nearest one but
    are not accepted. Each row is judged by itself, repeated or not; other
    columns are ignored.
    """
    run = _batches(model, docs)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "lang_pred", "score", "cross_entropy", "accepted"]
        for batch, found in run(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, found)], names=names)

    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = named.schema["doc_id"].dataType.simpleString()
    return named.mapInArrow(rows, f"doc_id {kind}, lang_pred string, score double, cross_entropy double, accepted boolean")


def in_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs``, all columns, whose ``text`` is accepted as one of the model's languages."""
    run = _batches(model, docs)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in run(batches):
            yield batch.filter(pa.array(found[3]))

    return docs.mapInArrow(kept, docs.schema)


def learned_tables(listed: DataFrame, alphabet: int) -> dict[str, list[tuple[np.ndarray, ...]]]:
    """Each language's tables of n-grams, fitted by one task a language to its words (``lang``, ``word``, ``count``)."""

    def learn(own: pa.Table) -> pa.Table:
        tables = kneser_ney(own["word"].to_pylist(), own["count"].to_numpy(), alphabet)
        columns = {name: [t[i].tobytes() for t in tables] for i, name in enumerate(TABLE_TYPES)}
        return pa.table({"lang": [own["lang"][0].as_py()] * ORDER, "level": list(range(ORDER)), **columns})

    schema = "lang string, level long, " + ", ".join(f"{name} binary" for name in TABLE_TYPES)
    found: dict[str, list[tuple[np.ndarray, ...]]] = {}
    for row in sorted(listed.groupBy("lang").applyInArrow(learn, schema).collect(), key=lambda r: (r.lang, r.level)):
        found.setdefault(row.lang, []).append(tuple(np.frombuffer(row[name], kind) for name, kind in TABLE_TYPES.items()))
    return found


def fit_language_model(
    docs: DataFrame, docs_per_language: int = 2000, chars_per_language: int = 10_000_000,
    id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
) -> LanguageModel:
    """Fit a model to a sample of each language's documents, chosen by a hash of their ids.

    The sample ends at ``docs_per_language`` documents or with the one that
    reaches ``chars_per_language`` characters. A fifth of it calibrates the
    rejection and isn't learned from. Rows without a language or text are left
    out; without any others the model knows no language and judges every text
    as ``und``. The driver gets finished tables of n-grams, never the words.
    """
    labelled = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    ).where("lang IS NOT NULL AND text IS NOT NULL")
    # A share of each language a little above the bound is drawn first, so that only the sample is sorted.
    drawn = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) / float(1 << 53)
    sizes = labelled.groupBy(F.col("lang").alias("sized")).agg(F.count("*").alias("documents"))
    sample = (
        labelled.withColumn("drawn", drawn)
        .join(F.broadcast(sizes), F.col("lang") == F.col("sized"))  # one row for each language
        .where(F.col("drawn") * F.col("documents") < 1.5 * docs_per_language + 100)
    )
    order = Window.partitionBy("lang").orderBy("drawn", "doc_id")
    earlier = F.coalesce(F.sum(F.length("text")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    chosen = (
        sample.withColumns({"place": F.row_number().over(order), "earlier": earlier})
        .where((F.col("place") <= docs_per_language) & (F.col("earlier") < chars_per_language)).checkpoint()
    )
    listed = (
        chosen.where("place % 5 != 0")
        .select("lang", F.explode(F.split(F.lower("text"), r"\P{L}+")).alias("word"))
        .where("word != ''").groupBy("lang", "word").count().checkpoint()
    )
    characters = listed.select(F.explode(F.split("word", ""))).distinct().count()
    alphabet = 2 * characters  # as many characters again may be unseen
    tables = learned_tables(listed, alphabet) if characters else {}
    if not tables:
        return LanguageModel([], [], 0.0, *[np.zeros(0)] * 2)
    languages, levels = list(tables), merged_levels(list(tables.values()))
    n = len(languages)
    model = LanguageModel(languages, levels, -float(np.log(alphabet)), np.zeros(n), np.full(n, np.inf))

    def entropies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column(0).to_pylist()):
                entropy, chars = cross_entropies(texts, model)
                langs = batch.column(1).slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([langs, pa.array(entropy.tolist(), pa.list_(pa.float64())), pa.array(chars)], names=["lang", "entropy", "chars"])

    held = chosen.where("place % 5 = 0").select("text", "lang").mapInArrow(entropies, "lang string, entropy array<double>, chars long")
    held = held.where("chars > 0").toPandas()
    nearest = np.array([languages[np.argmin(e)] for e in held["entropy"]], object)
    deviations = []
    for i, lang in enumerate(languages):
        own = held[(held["lang"] == lang) & (nearest == lang)]  # a wrong label says nothing about the language
        if len(own):
            under, chars = np.array([e[i] for e in own["entropy"]]), own["chars"].to_numpy()
            model.usual[i] = np.average(under, weights=chars)
            model.limit[i] = 0
            deviations.append(((under - model.usual[i]) * np.sqrt(chars)).max())
    if deviations:  # taken together, as a single language's sample may lack the rarer kinds of text
        model.limit[model.limit == 0] = TOLERANCE * max(1.0, *deviations)
    return model


def id_remainder(id_col: str, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds
