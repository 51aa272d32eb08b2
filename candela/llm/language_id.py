"""Language identification word by word, for texts that switch languages.

A linear-chain conditional random field labels every word with a language. A word
speaks for a language by its affixes, its letter sequences and, if it is frequent, by
itself; learned transitions say how seldom a text changes its language between two
words. The forward-backward algorithm turns both into each word's chance of being in
each language, and a document's language is the one with the greatest sum of chances.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.operators.worker_code import ship_package_code

#: The language of a text without letters.
UNKNOWN = "und"
WORD = re.compile(r"[^\W\d_]+")
STRETCH = 40
SLICE_CHARS = 4_000_000
_HASHES = 2**16


@dataclass
class LanguageModel:
    """Learned weights: of word features and of the step from one language to the next.

    ``lexicon`` gives each frequent word a feature of its own.
    """

    languages: list[str]
    lexicon: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray


def word_features(words: Iterable[str], lexicon: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Features at every letter of all words in turn, and where each word begins.

    A row holds the hashes of the two, three and four letters from there on, with marks
    for the word's beginning and end, so that they cover its affixes too; at the beginning
    the word's own feature follows. The last feature of all stands for none.
    """
    words, none = list(words), _HASHES + len(lexicon)
    text = "<" + "><".join(words) + ">"
    letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    begins = letters == ord("<")
    word = np.cumsum(begins)
    found = np.full((len(letters), 4), none)
    code = letters
    for n in (2, 3, 4):
        code = code[:-1] * np.uint64(0x9E3779B97F4A7C15) + letters[n - 1 :]
        whole = word[: len(code)] == word[n - 1 :]
        found[: len(code), n - 2][whole] = (code[whole] * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(48)).astype(np.int64)
    starts = np.flatnonzero(begins)
    found[starts, 3] = [_HASHES + lexicon[w] if w in lexicon else none for w in words]
    return found, starts


def _potentials(features: np.ndarray, starts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """How strongly each word speaks for each language, 1 for its best one."""
    sums = np.add.reduceat(sum(weights[column] for column in features.T), starts, axis=0)
    return np.exp(sums - sums.max(axis=1, keepdims=True))


def forward_backward(words: np.ndarray, lengths: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward chances of every word, up to a factor for each word.

    ``words`` holds the potentials of all texts in turn, ``lengths`` the number of words
    of each, longest text first, and ``steps`` the factors of the transitions. All texts
    advance by one word at a time. Before the first word every language is as likely.
    """
    starts = np.cumsum(lengths) - lengths
    forward, backward = np.empty_like(words), np.empty_like(words)
    longest = int(lengths[0]) if len(lengths) else 0
    running = np.searchsorted(-lengths, -np.arange(longest), side="left")
    state = np.full((len(lengths), words.shape[1]), 1 / words.shape[1], dtype=words.dtype)
    for t in range(longest):
        at = starts[: running[t]] + t
        state = (state[: running[t]] @ steps) * words[at]
        state /= state.sum(axis=1, keepdims=True)
        forward[at] = state
    state = np.ones((0, words.shape[1]), dtype=words.dtype)
    for t in range(longest - 1, -1, -1):
        at = starts[: running[t]] + t
        state = np.concatenate([state, np.ones((running[t] - len(state), words.shape[1]), dtype=words.dtype)])
        backward[at] = state
        state = (words[at] * state) @ steps.T
        state /= state.sum(axis=1, keepdims=True)
    return forward, backward


def fit(stretches: dict[str, list[list[str]]], rounds: int = 80, rate: float = 0.2, decay: float = 1e-3, seed: int = 7) -> LanguageModel:
    """Learn from stretches of words of known language.

    Texts that switch are made by joining the beginning of one stretch to the end of
    another, so that transitions are learned as well. All weights follow the gradient
    of the labels' likelihood, in steps scaled by its running mean and spread.
    """
    languages = sorted(stretches)
    if not languages:
        return LanguageModel([], {}, np.zeros((0, 0)), np.zeros((0, 0)))
    rng = np.random.default_rng(seed)
    rows, labels = [], []
    for k, language in enumerate(languages):
        words = [w for stretch in stretches[language] for w in stretch]
        words = (words * (STRETCH // len(words) + 1))[: max(STRETCH, len(words) // STRETCH * STRETCH)]
        rows += [words[i : i + STRETCH] for i in range(0, len(words), STRETCH)]
        labels += [k] * (len(words) // STRETCH)
    counted = Counter(w for row in rows for w in row)
    numbers = {w: i for i, w in enumerate(counted)}
    lexicon = {w: i for i, w in enumerate(w for w, n in counted.items() if n >= 5)}
    own = np.array([[numbers[w] for w in row] for row in rows])
    label = np.repeat(np.array(labels)[:, None], STRETCH, axis=1)
    other = rng.permutation(len(own))
    switched = np.arange(STRETCH) >= rng.integers(1, 2 * STRETCH, len(own))[:, None]
    own, label = np.where(switched, own[other], own).ravel(), np.where(switched, label[other], label).ravel()

    features, starts = word_features(numbers, lexicon)
    word_of = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(features)))
    k, n_words, n_features = len(languages), len(own), _HASHES + len(lexicon) + 1
    truth = np.eye(k)[label]
    lengths = np.full(n_words // STRETCH, STRETCH)
    later = np.flatnonzero(np.arange(n_words) % STRETCH)
    true_steps = truth[later - 1].T @ truth[later]
    values = [np.zeros((n_features, k)), np.zeros((k, k))]
    means, spreads = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for turn in range(1, rounds + 1):
        potentials = _potentials(features, starts, values[0])[own]
        steps = np.exp(values[1])
        forward, backward = forward_backward(potentials, lengths, steps)
        chances = forward * backward
        chances /= chances.sum(axis=1, keepdims=True)
        ahead = potentials[later] * backward[later]
        total = np.einsum("ni,ij,nj->n", forward[later - 1], steps, ahead)
        expected_steps = steps * (forward[later - 1].T @ (ahead / total[:, None]))
        missed = truth - chances
        by_word = [np.bincount(own, missed[:, j], len(starts))[word_of] for j in range(k)]
        by_feature = np.column_stack([sum(np.bincount(f, w, n_features) for f in features.T) for w in by_word])
        by_feature[-1] = 0
        for i, gradient in enumerate((by_feature, true_steps - expected_steps)):
            gradient = gradient / n_words - decay / n_words * values[i]
            means[i] = 0.9 * means[i] + 0.1 * gradient
            spreads[i] = 0.99 * spreads[i] + 0.01 * gradient**2
            size = np.sqrt(spreads[i] / (1 - 0.99**turn)) + 1e-8
            values[i] += rate * means[i] / (1 - 0.9**turn) / size
    return LanguageModel(languages, lexicon, values[0].astype(np.float32), values[1].astype(np.float32))


def train(labelled: DataFrame, per_language: int = 1000, seed: int = 7) -> LanguageModel:
    """A model of the languages in ``labelled`` (``text, lang``).

    It is fitted on the Spark driver to a bounded sample: one stretch of 40 words from
    each of ``per_language`` documents of a language, both chosen by hash. Rows without
    a language or without letters are left out; without any rows, every text is unknown
    to the model.
    """
    rows = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text")
    sizes = rows.groupBy("lang").agg(F.count("*").alias("n"))
    draw = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(2**30)) / 2.0**30
    # Twice the share that is needed leaves enough to choose from, and little to sort.
    few = rows.join(F.broadcast(sizes), "lang").withColumn("draw", draw).filter(F.col("draw") * F.col("n") < 2 * per_language)
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    few = few.withColumn("place", place).filter(F.col("place") <= per_language)
    words = few.select("lang", "draw", F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1)).alias("words"))
    start = F.floor(F.col("draw") * F.col("n") / per_language / 2 * F.greatest(F.lit(1), F.size("words") - STRETCH + 1))
    words = words.join(F.broadcast(sizes), "lang").select("lang", F.slice("words", start.cast("int") + 1, F.lit(STRETCH)).alias("words"))
    stretches: dict[str, list[list[str]]] = {}
    for r in words.collect():
        stretches.setdefault(r["lang"], []).append(list(r["words"]))
    return fit({k: sorted(v) for k, v in stretches.items()})


def _label(texts: list[str], model: LanguageModel) -> tuple[list, list, list]:
    """Language, score and spans of each text."""
    numbers: dict[str, int] = {}
    words = [np.array([numbers.setdefault(w, len(numbers)) for w in WORD.findall(t.lower())], dtype=np.int64) for t in texts]
    languages, scores, spans = [UNKNOWN] * len(texts), [0.0] * len(texts), [[] for _ in texts]
    if not numbers or not model.languages:
        return languages, scores, spans
    order = sorted(range(len(texts)), key=lambda i: -len(words[i]))
    lengths = np.array([len(words[i]) for i in order])
    potentials = _potentials(*word_features(numbers, model.lexicon), model.weights)
    potentials = potentials[np.concatenate([words[i] for i in order])]
    forward, backward = forward_backward(potentials, lengths, np.exp(model.transitions))
    chances = forward * backward
    chances /= chances.sum(axis=1, keepdims=True)
    best = chances.argmax(axis=1)
    for i, start, n in zip(order, np.cumsum(lengths) - lengths, lengths):
        if n:
            sums = chances[start : start + n].sum(axis=0, dtype=np.float64)
            languages[i], scores[i] = model.languages[sums.argmax()], min(1.0, float(sums.max() / n))
            own = best[start : start + n]
            edges = [0, *(np.flatnonzero(own[1:] != own[:-1]) + 1).tolist(), int(n)]
            spans[i] = [{"word": a, "n_words": b - a, "lang": model.languages[own[a]]} for a, b in zip(edges, edges[1:])]
    return languages, scores, spans


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document with its language ``lang_pred``, ``score`` and ``spans``.

    ``score`` is the mean chance of the document's words to be in that language.
    ``spans`` are the stretches of words in one language: number of the first word (from
    0, words being runs of letters), number of words, language. A text that is null or
    has no letter is ``und`` with score 0 and without spans. Only the text decides;
    repeated rows get a row each, and other columns are ignored.
    """
    span = pa.list_(pa.struct([("word", pa.int64()), ("n_words", pa.int64()), ("lang", pa.string())]))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.cumsum([len(t) for t in batch.column(1).to_pylist()]) // SLICE_CHARS
            edges = [0, *(np.flatnonzero(np.diff(lengths)) + 1).tolist(), len(lengths)]
            for a, b in zip(edges, edges[1:]):
                part = batch.slice(a, b - a)
                languages, scores, spans = _label(part.column(1).to_pylist(), model)
                columns = [part.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(spans, span)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_pred", "score", "spans"])

    ship_package_code()
    ids = docs.schema["doc_id"].dataType.simpleString()
    # Texts without letters go along as empty ones.
    text = F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).otherwise("")
    return docs.select("doc_id", text.alias("text")).mapInArrow(
        label, f"doc_id {ids}, lang_pred string, score double, spans array<struct<word: long, n_words: long, lang: string>>"
    )
