"""A small gated recurrent language model, trained and applied inside Spark tasks with numpy.

The output is factored: a softmax over word classes, then one over the words of the class. Words beyond the model's
vocabulary form the last class; within it, their counts in the whole corpus decide. As context they still
differ: each has one of many input vectors by its hash. Documents run through the network side
by side in lanes. Training cuts gradients at window ends, but the state is carried on, so each document is read as a whole.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_breadth.llm.tables import saved
from market_breadth.llm.words import lowered_words, record_batches, word_hashes

FOLDS, HELD_OUT = 5, 1
#: The hash that stands for the end of a document; no word is empty.
END = word_hashes([b""])[0]
#: Word classes and words in each; the last class is for all other words.
CLASSES, CLASS_WORDS = 32, 64
VOCABULARY = (CLASSES - 1) * CLASS_WORDS
#: Input vectors that words beyond the vocabulary share, and the input that starts a document.
OTHER_INPUTS = 2_048
START = VOCABULARY + OTHER_INPUTS
#: Most frequent words whose counts every task holds; counts of the others are joined.
FREQUENT = 1 << 16
HIDDEN, LANES, STEPS, RATE = 16, 256, 32, 0.05
#: Training documents on which the first weights are fitted, before every task continues with its own.
FIRST_DOCUMENTS = 400
#: Documents' text that a task holds at once, and models averaged in one group.
CHUNK_WORDS, AVERAGED = 2_000_000, 64


def in_training(doc_id) -> bool:
    """Four of five documents, by a checksum of the id's text."""
    return zlib.crc32(str(doc_id).encode()) % FOLDS != HELD_OUT


class Lexicon(NamedTuple):
    """Frequent words by ascending hash, with their counts and places in the model's vocabulary (VOCABULARY: none)."""

    hashes: np.ndarray
    counts: np.ndarray
    places: np.ndarray

    @staticmethod
    def of(rows: Iterable[tuple[int, int]]) -> Lexicon:
        hashes = np.array([h for h, _ in rows], np.int64).view(np.uint64)
        counts = np.array([c for _, c in rows], np.int64)
        order = np.argsort(hashes)
        # The end of a document is always in the vocabulary; the others enter by frequency.
        rank = np.empty(len(rows), np.int64)
        rank[np.lexsort((hashes, -counts, hashes != END))] = np.arange(len(rows))
        return Lexicon(hashes[order], counts[order], np.minimum(rank, VOCABULARY)[order])

    def find(self, tokens: np.ndarray) -> np.ndarray:
        """The row of each token, or -1."""
        if not len(self.hashes):
            return np.full(len(tokens), -1)
        at = np.minimum(np.searchsorted(self.hashes, tokens), len(self.hashes) - 1)
        return np.where(self.hashes[at] == tokens, at, -1)

    def vocabulary(self, tokens: np.ndarray) -> np.ndarray:
        """The network's input for each token; from VOCABULARY up it stands for other words."""
        at = self.find(tokens)
        place = np.where(at < 0, VOCABULARY, self.places[at] if len(self.places) else VOCABULARY)
        return np.where(place < VOCABULARY, place, VOCABULARY + (tokens % np.uint64(OTHER_INPUTS)).astype(np.int64)).astype(np.int32)


def first_weights() -> list[np.ndarray]:
    """Gate inputs per previous word (the last row starts a document), recurrent gates, class outputs, word outputs."""
    random = np.random.default_rng(9)
    shapes = (START + 1, 3 * HIDDEN), (HIDDEN, 3 * HIDDEN), (HIDDEN + 1, CLASSES), (CLASSES - 1, HIDDEN + 1, CLASS_WORDS)
    return [(random.standard_normal(shape) * 0.1).astype(np.float32) for shape in shapes]


def _set_to_counts(weights: list[np.ndarray], lexicon: Lexicon, other_tokens: int) -> None:
    """Start the output biases at the logarithm of the corpus counts, so that training only has to learn from context."""
    counts = np.full(VOCABULARY, 0.5)
    known = lexicon.places < VOCABULARY
    counts[lexicon.places[known]] += lexicon.counts[known]
    by_class = counts.reshape(-1, CLASS_WORDS)
    weights[2][-1] = np.log(np.append(by_class.sum(axis=1), other_tokens + 0.5))
    weights[3][:, -1] = np.log(by_class)


def _in_lanes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A lane and a first step for each document: longest first, each to the shortest lane, lanes by falling length."""
    import heapq

    lanes = [(0, k) for k in range(min(LANES, len(lengths)))]
    lane, first = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for doc in np.argsort(-lengths, kind="stable"):
        used, k = heapq.heappop(lanes)
        lane[doc], first[doc] = k, used
        heapq.heappush(lanes, (used + int(lengths[doc]), k))
    order = np.empty(len(lanes), np.int64)
    order[[k for _, k in sorted(lanes, reverse=True)]] = np.arange(len(lanes))
    return order[lane], first


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x -= x.max(axis=1, keepdims=True)
    x -= np.log(np.exp(x).sum(axis=1, keepdims=True))
    return x


def run_network(weights: list[np.ndarray], docs: list[np.ndarray], learn: bool) -> np.ndarray:
    """The natural log-likelihood of each document, given as the network's inputs, with words of the last class counted as that class alone.

    With ``learn``, ``weights`` are updated after each window. Tokens lie lane after lane in flat arrays, from which each
    window takes its part, so memory grows with the tokens however unequal the documents are.
    """
    inputs, recurrent, to_class, to_word = weights
    seen = [np.full_like(w, 1e-3) for w in weights] if learn else []
    lengths = np.array([len(d) for d in docs])
    lane, first = _in_lanes(lengths)
    order = np.lexsort((first, lane))
    token = np.concatenate([docs[k] for k in order])
    owner = np.repeat(order.astype(np.int32), lengths[order])
    before = np.append(np.int32(START), token[:-1])
    before[np.cumsum(lengths[order])[:-1]] = START
    lane_tokens = np.bincount(lane, lengths).astype(np.int64)
    lane_starts = np.cumsum(lane_tokens) - lane_tokens
    score = np.zeros(len(docs))
    state = np.zeros((len(lane_tokens), HIDDEN), np.float32)
    for at in range(0, int(lane_tokens[0]), STEPS):
        width = int((lane_tokens > at).sum())  # lanes end in order
        step = np.arange(at, min(at + STEPS, lane_tokens[0]))[:, None]
        # Past its end a lane has no target; what it reads there changes nothing.
        spots = np.minimum(lane_starts[:width] + step, len(token) - 1)
        target = np.where(step < lane_tokens[:width], np.minimum(token[spots], VOCABULARY), -1)
        previous, doc = before[spots], owner[spots]
        steps, h = len(target), state[:width]
        kept = (previous != START).astype(np.float32)[..., None]
        gates = inputs[previous]
        states = np.empty((steps + 1, width, HIDDEN), np.float32)
        states[0] = h
        memory = []
        for t in range(steps):
            h = h * kept[t]
            again = h @ recurrent
            open_ = 0.5 + 0.5 * np.tanh(0.5 * (gates[t, :, : 2 * HIDDEN] + again[:, : 2 * HIDDEN]))
            reset, update = open_[:, :HIDDEN], open_[:, HIDDEN:]
            new = np.tanh(gates[t, :, 2 * HIDDEN :] + reset * again[:, 2 * HIDDEN :])
            if learn:
                memory.append((h, again[:, 2 * HIDDEN :], reset, update, new))
            h = new + update * (h - new)
            states[t + 1] = h
        state[:width] = h
        real = np.flatnonzero(target.ravel() >= 0)
        hidden = np.ones((len(real), HIDDEN + 1), np.float32)
        hidden[:, :HIDDEN] = states[1:].reshape(-1, HIDDEN)[real]
        goal = target.ravel()[real]
        kind, word = np.divmod(goal, CLASS_WORDS)
        order = np.argsort(kind, kind="stable")
        hidden, kind, word = hidden[order], kind[order], word[order]
        chosen = np.arange(len(order))
        classes = _log_softmax(hidden @ to_class)
        logs = classes[chosen, kind].astype(np.float64)
        bounds = np.searchsorted(kind, np.arange(CLASSES + 1))
        if learn:
            error = np.exp(classes)
            error[chosen, kind] -= 1
            slopes = [None, *(np.zeros_like(w) for w in weights[1:])]
            slopes[2] = hidden.T @ error
            back = error @ to_class.T
        for k in range(CLASSES - 1):
            mine = slice(bounds[k], bounds[k + 1])
            if mine.start < mine.stop:
                words = _log_softmax(hidden[mine] @ to_word[k])
                picked = np.arange(len(words)), word[mine]
                logs[mine] += words[picked]
                if learn:
                    error = np.exp(words)
                    error[picked] -= 1
                    slopes[3][k] = hidden[mine].T @ error
                    back[mine] += error @ to_word[k].T
        score += np.bincount(doc.ravel()[real[order]], logs, len(docs))
        if not learn:
            continue
        wanted = np.zeros((steps * width, HIDDEN), np.float32)
        wanted[real[order]] = back[:, :HIDDEN]
        wanted, gate_slopes, later = wanted.reshape(steps, width, HIDDEN), np.empty_like(gates), 0.0
        for t in reversed(range(steps)):
            h, again, reset, update, new = memory[t]
            out = wanted[t] + later
            d_new = out * (1 - update) * (1 - new * new)
            d_reset = d_new * again * reset * (1 - reset)
            d_update = out * (h - new) * update * (1 - update)
            gate_slopes[t] = np.concatenate((d_reset, d_update, d_new), axis=1)
            inner = np.concatenate((d_reset, d_update, d_new * reset), axis=1)
            slopes[1] += h.T @ inner
            later = (out * update + inner @ recurrent.T) * kept[t]
        flat = previous.ravel()
        by_word = np.argsort(flat, kind="stable")
        starts = np.flatnonzero(np.diff(flat[by_word], prepend=-2))
        slopes[0] = np.add.reduceat(gate_slopes.reshape(-1, 3 * HIDDEN)[by_word], starts, axis=0)
        # Of the inputs, only those that were read change.
        for weight, slope, squares, rows in zip(weights, slopes, seen, (flat[by_word][starts], ..., ..., ...)):
            slope /= len(real) ** 0.5
            squares[rows] += slope * slope
            weight[rows] -= RATE * slope / np.sqrt(squares[rows])
    return score


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[object, np.ndarray]]]:
    """Documents as (id, token hashes with END), in lists of about CHUNK_WORDS tokens."""
    held, size = [], 0
    for batch in batches:
        for doc, text in zip(*(c.to_pylist() for c in batch.columns)):
            held.append((doc, np.append(word_hashes(lowered_words(text)), END)))
            size += len(held[-1][1])
            if size >= CHUNK_WORDS:
                yield held
                held, size = [], 0
    if held:
        yield held


def _packed(weights: list[np.ndarray]) -> bytes:
    return np.concatenate([w.ravel() for w in weights]).tobytes()


def _unpacked(data: bytes) -> list[np.ndarray]:
    flat, weights = np.frombuffer(data, np.float32), []
    for like in first_weights():
        weights.append(flat[: like.size].reshape(like.shape).copy())
        flat = flat[like.size :]
    return weights


def document_log_likelihoods(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    Tokens are words with A-Z in lower case, then one end per document. The model learns from the documents with
    ``in_training(id)``. score is its log10 probability of the whole text; base_score is that of smoothed word counts
    alone. n_known counts tokens that occur in training.

    Null and empty texts are their end alone. Repeated rows are read and scored each for itself; a row without an id counts as
    one whose id is the text None. Without a training document all weights stay at their start. Other columns are ignored.
    """
    spark = docs.sparkSession
    key = docs.select(F.col(id).alias("doc")).schema["doc"].dataType.simpleString()
    texts = docs.select(F.col(id).alias("doc"), F.col(text).cast("binary").alias("text"))
    counted = spark.createDataFrame([], "word long, n long").schema

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            taught = [tokens for doc, tokens in chunk if in_training(doc)]
            if taught:
                words, n = np.unique(np.concatenate(taught), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    counts = saved(texts.mapInArrow(count, counted).groupBy("word").agg(F.sum("n").alias("n")), "word_counts")
    train_tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.col("word") != int(END.view(np.int64)), F.desc("n"), "word").limit(FREQUENT)
    # Stored first, as otherwise every partition would send its own most frequent words to the driver.
    lexicon = Lexicon.of([tuple(r) for r in saved(top, "frequent_words").collect()])
    in_vocabulary = lexicon.places < VOCABULARY
    other_tokens = train_tokens - int(lexicon.counts[in_vocabulary].sum())
    other_words = distinct - int(in_vocabulary.sum())
    held_lexicon = spark.sparkContext.broadcast(lexicon)

    taught = F.crc32(F.coalesce(F.col("doc").cast("string"), F.lit("None")).cast("binary")) % FOLDS != HELD_OUT
    by_hash = F.xxhash64("doc"), F.col("doc")
    start = first_weights()
    _set_to_counts(start, lexicon, other_tokens)
    untrained = spark.sparkContext.broadcast(_packed(start))

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = _unpacked(untrained.value)
        for chunk in _chunks(batches):
            run_network(weights, [held_lexicon.value.vocabulary(words) for _, words in chunk], True)
        yield pa.RecordBatch.from_arrays([pa.array([_packed(weights)], pa.binary())], ["weights"])

    # The ids are chosen first, so that no other texts are moved.
    ids = saved(texts.where(taught).select("doc").orderBy(*by_hash).limit(FIRST_DOCUMENTS), "first_ids")
    chosen = texts.join(F.broadcast(ids), "doc", "left_semi").orderBy(*by_hash).limit(FIRST_DOCUMENTS)
    fitted = saved(chosen.mapInArrow(begin, "weights binary"), "first_weights").first()
    held_start = spark.sparkContext.broadcast(fitted.weights if fitted else untrained.value)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        weights, tokens = _unpacked(held_start.value), 0
        for chunk in _chunks(batches):
            places = [held_lexicon.value.vocabulary(words) for _, words in chunk]
            run_network(weights, places, True)
            tokens += sum(map(len, places))
        if tokens:
            yield from record_batches([(TaskContext.get().partitionId(), tokens, _packed(weights))], model)

    def averaged(models: pa.Table) -> pa.Table:
        parts, tokens, weights = (c.to_pylist() for c in models.columns)
        mean = sum(n * np.frombuffer(w, np.float32).astype(np.float64) for n, w in zip(tokens, weights)) / sum(tokens)
        return pa.Table.from_batches(record_batches([(parts[0] // AVERAGED, sum(tokens), mean.astype(np.float32).tobytes())], model))

    model = spark.createDataFrame([], "part long, tokens long, weights binary").schema
    models = saved(texts.where(taught).mapInArrow(learn, model), "models")
    while models.count() > 1:
        models = saved(models.groupBy(F.floor(F.col("part") / AVERAGED)).applyInArrow(averaged, model), "models")
    final = models.first()
    held_weights = spark.sparkContext.broadcast(final.weights if final else held_start.value)

    scored = spark.createDataFrame(
        [], f"doc {key}, row long, held_out boolean, n_tokens long, n_known long, n_other long, base double, other double, network double, words array<long>"
    ).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        words, weights, row = held_lexicon.value, _unpacked(held_weights.value), TaskContext.get().partitionId() << 33
        logs = np.log10(words.counts + 0.5)

        def rows():
            nonlocal row
            for chunk in _chunks(batches):
                found = [words.find(tokens) for _, tokens in chunk]
                places = [words.vocabulary(tokens) for _, tokens in chunk]
                for (doc, tokens), at, place, network in zip(chunk, found, places, run_network(weights, places, False)):
                    known = at[at >= 0]
                    outside = at[(at >= 0) & (place >= VOCABULARY)]
                    yield (
                        doc, row, not in_training(doc), len(tokens), len(known), int((place >= VOCABULARY).sum()),
                        float(logs[known].sum()), float(logs[outside].sum()), float(network) / np.log(10), tokens[at < 0].view(np.int64),
                    )
                    row += 1

        yield from record_batches(rows(), scored, 2_000)

    partial = saved(texts.mapInArrow(score, scored), "partial_scores")
    # Rare words: each occurrence brings the logarithm of its count.
    rare = (
        partial.select("row", F.explode("words").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
        .join(counts, "word", "left").groupBy("row").agg(
            F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare"),
            F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("rare_known"),
        )
    )
    every = float(np.log10(train_tokens + 0.5 * (distinct + 1)))
    others = float(np.log10(other_tokens + 0.5 * (other_words + 1)))
    rest = F.coalesce("rare", F.lit(0.0))
    return partial.join(rare, "row", "left").select(
        F.col("doc").alias(id), "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + rest - F.col("n_tokens") * every).alias("base_score"),
        (F.col("network") + F.col("other") + rest - F.col("n_other") * others).alias("score"),
    )
