"""Log-likelihood of documents under a gated recurrent language model.

The output softmax is factored by class.  From all words before it, the network
predicts the class of the next word and a mixture of topics, and class and topics
together give the word.  Classes hold words of like frequency that are common in
the same topic.

Counts, topics and the network come from the whole training corpus.  Every task
trains a copy of the network on its documents by truncated backpropagation
through time, and the copies' weights are averaged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsite.llm.words import word_hashes
from gridsite.sources.reports import read_table

#: Stands for the end of a text among the word hashes.
END = np.uint64(0)
TOPICS, LEVELS, HIDDEN, WINDOW = 8, 6, 16, 32
#: Words predicted at a time, at least.
PREDICTED = 1 << 13
#: Words' worth of a class's overall shares that count in each topic.
PRIOR = 50


def tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each text followed by ``END``, and the number of tokens per text."""
    hashes, counts = [], []
    for _, words, n in word_hashes(texts):
        hashes.append(np.insert(words, np.cumsum(n), END))
        counts.append(n + 1)
    return (np.concatenate(hashes), np.concatenate(counts)) if counts else (np.empty(0, np.uint64), np.empty(0, int))


def count_words(df: DataFrame, text_col: str) -> DataFrame:
    """How often each token occurs: word (its hash), n."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = np.unique(tokens(batch.column(0).to_pylist())[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

    texts = df.select(F.coalesce(F.col(text_col), F.lit("")))
    return texts.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _softmax(x: np.ndarray) -> np.ndarray:
    """Softmax of each row, worked out in ``x`` itself."""
    x -= x.max(axis=1, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(axis=1, keepdims=True)
    return x


class GatedNetwork:
    """A gated recurrent network that predicts the next word's class and topics from the classes so far."""

    def __init__(self, class_sizes: np.ndarray, seed: int = 1) -> None:
        draw = np.random.default_rng(seed)
        scale, n = HIDDEN**-0.5, len(class_sizes)
        shapes = {"x": (n, 3 * HIDDEN), "u": (HIDDEN, 3 * HIDDEN), "v": (HIDDEN, n), "w": (HIDDEN, TOPICS), "c": (TOPICS,)}
        self.weights = {k: (draw.normal(size=s) * scale * (k != "c")).astype(np.float32) for k, s in shapes.items()}
        self.weights["b"] = np.log((class_sizes + 1) / (class_sizes + 1).sum()).astype(np.float32)

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def load(self, flat: np.ndarray) -> None:
        for k, w in self.weights.items():
            self.weights[k], flat = flat[: w.size].reshape(w.shape).astype(np.float32), flat[w.size :]

    def step(self, h: np.ndarray, given: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The next state, and what backpropagation needs of it."""
        x, u = self.weights["x"].take(given, axis=0), (self.weights["u"].T @ h.T).T  # the faster way round
        gates = _sigmoid(x[:, : 2 * HIDDEN] + u[:, : 2 * HIDDEN])
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(x[:, 2 * HIDDEN :] + reset * u[:, 2 * HIDDEN :])
        return new + keep * (h - new), (h, given, keep, reset, new, u[:, 2 * HIDDEN :])

    def predict(self, h: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probability of each class next, and of each topic before and after seeing the word's ``shares`` of them."""
        topics = _softmax(h @ self.weights["w"] + self.weights["c"])
        return _softmax(h @ self.weights["v"] + self.weights["b"]), topics, topics * shares

    def train(self, classes: np.ndarray, places: np.ndarray, shares: np.ndarray, end: int, lanes: int = 512, rate: float = 0.01) -> None:
        """One pass over a stream of words, its state carried from window to window.

        ``places`` are the words' rows in ``shares``, their part of their class in each topic.
        """
        lanes = max(1, min(lanes, len(classes) // (2 * WINDOW)))
        steps = len(classes) // lanes
        table, places = (x[: lanes * steps].reshape(lanes, steps) for x in (classes, places))
        h = np.zeros((lanes, HIDDEN), dtype=np.float32)
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        every = np.arange(len(self.weights["x"]))
        for turn, at in enumerate(range(0, steps - 1, WINDOW), 1):
            window = np.ascontiguousarray(table[:, at : at + WINDOW + 1].T)
            past, states = [], []
            for given in window[:-1]:
                h, kept = self.step(h * (given != end)[:, None], given)
                past.append(kept), states.append(h)
            # predictions and their errors for the whole window at once, time after time
            state, following = np.concatenate(states), window[1:].ravel()
            error, topics, joint = self.predict(state, shares[places[:, at + 1 : at + len(window)].T.ravel()])
            error[np.arange(len(error)), following] -= 1
            topics -= joint / joint.sum(axis=1, keepdims=True)
            grad = {"v": state.T @ error, "b": error.sum(axis=0), "w": state.T @ topics, "c": topics.sum(axis=0)}
            pull = error @ self.weights["v"].T + topics @ self.weights["w"].T
            back = np.zeros_like(h)
            d_x, d_u = np.empty((2, len(state), 3 * HIDDEN), dtype=np.float32)
            for t in range(len(past))[::-1]:
                before, given, keep, reset, new, u = past[t]
                now = slice(t * lanes, (t + 1) * lanes)
                back += pull[now]
                rest = back * (1 - keep)
                d_new = rest * (1 - new * new)
                d_x[now, :HIDDEN] = rest * (before - new) * keep
                d_x[now, HIDDEN : 2 * HIDDEN] = d_new * u * reset * (1 - reset)
                d_x[now, 2 * HIDDEN :] = d_new
                d_u[now, : 2 * HIDDEN] = d_x[now, : 2 * HIDDEN]
                d_u[now, 2 * HIDDEN :] = d_new * reset
                back = (back * keep + d_u[now] @ self.weights["u"].T) * (given != end)[:, None]
            befores, given = (np.concatenate([p[i] for p in past]) for i in (0, 1))
            grad["x"] = (every[:, None] == given).astype(np.float32) @ d_x
            grad["u"] = befores.T @ d_u
            for k, w in self.weights.items():  # Adam
                g = np.clip(grad[k] / (lanes * WINDOW), -1, 1)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                w -= rate * (mean[k] / (1 - 0.9**turn)) / (np.sqrt(square[k] / (1 - 0.99**turn)) + 1e-8)


@dataclass
class LanguageModel:
    """Frequent words by rising hash with their counts and classes; the last two classes are rare words and the end.

    ``shares`` has each word's part of its class in every topic, and a last row of ones for rare words.
    """

    words: np.ndarray
    counts: np.ndarray
    all_tokens: int
    distinct: int
    classes: np.ndarray | None = None
    shares: np.ndarray | None = None
    network: GatedNetwork | None = None

    def __post_init__(self) -> None:
        # where the words begin that share their leading bits, several such runs for each word
        bits = max(1, min(20, int(len(self.words)).bit_length() + 3))
        self.shift = np.uint64(64 - bits)
        self.begins = np.searchsorted(self.words, np.arange(1 << bits, dtype=np.uint64) << self.shift).astype(np.int32)

    @property
    def rare_total(self) -> int:
        return int(self.all_tokens - self.counts.sum()) + max(0, int(self.distinct - len(self.words))) + 1

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each token among the frequent words, and whether it is one."""
        last = len(self.words) - 1
        at = np.minimum(self.begins[hashes >> self.shift], last)
        behind = np.flatnonzero((self.words[at] < hashes) & (at < last))
        while len(behind):  # hashes are spread evenly, so few words share their leading bits
            at[behind] += 1
            behind = behind[at[behind] < last]
            behind = behind[self.words[at[behind]] < hashes[behind]]
        return at, self.words[at] == hashes


def _summed(df: DataFrame, text_col: str, width: int, function: Callable[[np.ndarray, np.ndarray], np.ndarray], rows: int) -> np.ndarray:
    """Sum over all texts of the ``rows`` x ``width`` numbers that ``function`` makes of tokens and texts' lengths.

    Each task adds up its own texts, so the result's size is all that grows with neither texts nor tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((rows, width))
        for batch in batches:
            for at in range(0, len(batch), 4000):
                total += function(*tokens(batch.column(0).slice(at, 4000).to_pylist()))
        some = np.flatnonzero(total.any(axis=1))
        columns = [pa.array(some), *(pa.array(total[some, i]) for i in range(width))]
        yield pa.RecordBatch.from_arrays(columns, names=["place", *names])

    names = [f"v{i}" for i in range(width)]
    texts = df.select(F.coalesce(F.col(text_col), F.lit("")))
    made = texts.mapInArrow(run, "place long, " + ", ".join(f"{n} double" for n in names))
    found = made.groupBy("place").agg(*(F.sum(n).alias(n) for n in names)).toPandas()
    total = np.zeros((rows, width))
    total[found["place"]] = found[names]
    return total


def topic_centres(together: np.ndarray) -> np.ndarray:
    """Directions of up to ``TOPICS`` groups of words that occur in the same documents, from how often they do."""
    near = together / (np.linalg.norm(together, axis=1, keepdims=True) + 1e-9)
    centres = near[:1]
    while len(centres) < min(TOPICS, len(near)):  # each further one is least like those before
        centres = np.vstack([centres, near[(near @ centres.T).max(axis=1).argmin()]])
    for _ in range(12):
        group = (near @ centres.T).argmax(axis=1)
        sums = np.stack([near[group == k].sum(axis=0) for k in range(len(centres))])
        centres = sums / (np.linalg.norm(sums, axis=1, keepdims=True) + 1e-9)
    return centres.astype(np.float32)


def find_topics(df: DataFrame, model: LanguageModel, text_col: str, common: int = 300) -> np.ndarray:
    """How often each frequent word stands in documents of each topic, over all documents."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    often = np.argsort(-model.counts, kind="stable")[:common]
    column = np.full(len(model.words), -1)
    column[often] = np.arange(len(often))

    def vectors(hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        at, known = shared.value.look_up(hashes)
        text = np.repeat(np.arange(len(sizes)), sizes)
        seen = known & (column[at] >= 0)
        docs = np.bincount(text[seen] * len(often) + column[at[seen]], minlength=len(sizes) * len(often))
        docs = np.sqrt(docs.reshape(len(sizes), -1)).astype(np.float32)
        return docs / (np.linalg.norm(docs, axis=1, keepdims=True) + 1e-9), at, text, known

    def together(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        docs = vectors(hashes, sizes)[0]
        return docs.T @ docs

    def by_topic(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        docs, at, text, known = vectors(hashes, sizes)
        topic = (docs @ centres.T).argmax(axis=1)[text]
        n = len(shared.value.words) * TOPICS
        return np.bincount(at[known] * TOPICS + topic[known], minlength=n).reshape(-1, TOPICS)

    centres = topic_centres(_summed(df, text_col, len(often), together, len(often)))
    return _summed(df, text_col, TOPICS, by_topic, len(model.words))


def group_words(counts: np.ndarray, in_topic: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Class of each frequent word, and its share of the class in every topic.

    A word belongs to the topic that has most of it for the topic's size, and
    there to one of ``LEVELS`` by its count.
    """
    sizes = in_topic.sum(axis=0) + 1
    best = ((in_topic + 0.1 * sizes / sizes.sum()) / sizes).argmax(axis=1)
    order = np.argsort(-counts, kind="stable")
    level = np.empty(len(counts), dtype=int)
    level[order] = np.minimum(np.cumsum(counts[order]) * LEVELS // max(1, counts.sum()), LEVELS - 1)
    classes = best * LEVELS + level
    classes[end] = TOPICS * LEVELS + 1
    of_class = np.stack([np.bincount(classes, weights=c, minlength=TOPICS * LEVELS + 2) for c in in_topic.T], axis=1)
    whole = np.bincount(classes, weights=counts, minlength=TOPICS * LEVELS + 2)
    # a topic that has little of a class takes the words' overall shares
    overall = counts / np.maximum(whole[classes], 1)
    shares = (in_topic + PRIOR * overall[:, None]) / (of_class[classes] + PRIOR)
    shares[end] = 1
    return classes, np.vstack([shares, np.ones(TOPICS)]).astype(np.float32)


def train_network(df: DataFrame, model: LanguageModel, text_col: str, rounds: int) -> None:
    """Train the network on all texts: in each round every task trains a copy, and the copies are averaged by their tokens."""
    rare, end = TOPICS * LEVELS, TOPICS * LEVELS + 1
    for _ in range(rounds):
        shared = df.sparkSession.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, seen = shared.value, 0
            start = own.network.flat()
            for batch in batches:
                for first in range(0, len(batch), 10_000):
                    hashes, sizes = tokens(batch.column(0).slice(first, 10_000).to_pylist())
                    at, known = own.look_up(hashes)
                    classes, places = np.where(known, own.classes[at], rare), np.where(known, at, len(own.words))
                    own.network.train(classes, places, own.shares, end)
                    seen += len(hashes)
            moved = own.network.flat().astype(float) * seen
            own.network.load(start)  # the worker may keep the model for its next task
            if seen:
                columns = [pa.array(np.arange(len(moved))), pa.array(moved), pa.array(np.full(len(moved), seen))]
                yield pa.RecordBatch.from_arrays(columns, names=["place", "weight", "seen"])

        texts = df.select(F.coalesce(F.col(text_col), F.lit("")))
        copies = texts.mapInArrow(run, "place long, weight double, seen long")
        mean = copies.groupBy("place").agg((F.sum("weight") / F.sum("seen")).alias("weight")).orderBy("place").toPandas()
        if len(mean):
            model.network.load(mean["weight"].to_numpy())


def fit_model(df: DataFrame, counts: DataFrame, *, max_words: int = 1 << 17, rounds: int = 1, text_col: str = "text") -> LanguageModel:
    """Train on all texts of ``df``, whose words ``counts`` has counted.

    The ``max_words`` most frequent words get classes of their own kind, at any
    corpus size; the others share one and are told apart by their counts.
    """
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # counts in steps of an eighth of a power of two: the lowest step down to which the words fit
    step = F.floor(8 * F.log2("n")).cast("int")
    lowest, fit = 0, 0
    for row in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        fit += row["count"]
        if fit >= max_words:
            lowest = row["step"] + 1
            break
    frequent = counts.where((step >= lowest) | (F.col("word") == 0)).toPandas()
    words = frequent["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    words, n = words[order], frequent["n"].to_numpy(np.int64)[order]
    if not len(words):
        words, n = np.array([END]), np.array([0])
    model = LanguageModel(words, n, total, distinct)
    model.classes, model.shares = group_words(n, find_topics(df, model, text_col), int(np.searchsorted(words, END)))
    sizes = np.bincount(model.classes, weights=n, minlength=TOPICS * LEVELS + 2)
    sizes[TOPICS * LEVELS] = total - n.sum()
    model.network = GatedNetwork(sizes)
    train_network(df, model, text_col, rounds)
    return model


def score_batch(texts: list[str], model: LanguageModel) -> dict[str, list | np.ndarray]:
    """Sums over each text's tokens, and its words that aren't among the frequent ones."""
    hashes, sizes = tokens(texts)
    first = np.cumsum(sizes) - sizes
    at, known = model.look_up(hashes)
    rare, end = TOPICS * LEVELS, TOPICS * LEVELS + 1
    classes = np.where(known, model.classes[at], rare).astype(np.int16)
    base = np.where(known, np.log10((model.counts[at] + 1) / (model.all_tokens + model.distinct + 1)), 0)
    shares = np.where(known, at, len(model.words))
    order = np.argsort(-sizes, kind="stable")
    lengths, starts = sizes[order], first[order]
    h, given = np.zeros((len(order), HIDDEN), dtype=np.float32), np.full(len(order), end)
    found = np.zeros(len(order))
    states, places, waiting = [], [], 0
    for t in range(lengths[0]):  # all texts side by side, the longest first
        active = np.searchsorted(-lengths, -t, side="left")
        h, _ = model.network.step(h[:active], given[:active])
        given = classes[starts[:active] + t]
        states.append(h), places.append(starts[:active] + t)
        waiting += active
        if waiting >= PREDICTED or t == lengths[0] - 1:  # the words of several steps at once
            place = np.concatenate(places)
            of_class, _, joint = model.network.predict(np.concatenate(states), model.shares[shares[place]])
            logs = np.log10(of_class[np.arange(waiting), classes[place]] * joint.sum(axis=1), dtype=float)
            for part in np.split(logs, np.cumsum([len(p) for p in places])[:-1]):
                found[: len(part)] += part
            states, places, waiting = [], [], 0
    score = np.empty(len(order))
    score[order] = found
    others = np.split(hashes.view(np.int64)[~known], np.cumsum(np.add.reduceat(~known, first, dtype=np.int64))[:-1])
    return {
        "n_tokens": sizes,
        "n_frequent": np.add.reduceat(known & (model.counts[at] > 0), first, dtype=np.int64),
        "base": np.add.reduceat(base, first),
        "score": score,
        "rare": others,
    }


def score_documents(df: DataFrame, training: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10-probability of every whole text, after learning from the texts of ``training``.

    Returns the id, n_tokens (words and one end), n_known (tokens that
    ``training`` has), train_tokens, base_score (under add-one word
    frequencies) and score (under the network), one row for each input row.
    Null and empty texts are their end alone.  Without training texts no token
    is known, and an empty ``df`` gives no rows.
    """
    counts = count_words(training, text_col).checkpoint()
    model = df.sparkSession.sparkContext.broadcast(fit_model(training, counts, text_col=text_col))
    names = ["id", "n_tokens", "n_frequent", "base", "score", "rare"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 10_000):
                batch = whole.slice(at, 10_000)
                made = score_batch(batch.column(1).to_pylist(), model.value)
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *(pa.array(made[n], k) for n, k in zip(names[1:], kinds))], names=names
                )

    kind = df.schema[id_col].dataType.simpleString()
    texts = df.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")))
    scored = texts.mapInArrow(run, f"id {kind}, n_tokens long, n_frequent long, base double, score double, rare array<long>")
    scored = scored.checkpoint().withColumn("_row", F.monotonically_increasing_id())
    total, rare_total = model.value.all_tokens + model.value.distinct + 1, model.value.rare_total
    seen = F.coalesce(F.col("n"), F.lit(0)) + 1
    rest = (
        scored.select("_row", F.explode("rare").alias("word"))
        .join(counts, "word", "left")
        .groupBy("_row")
        .agg(
            F.count("n").alias("_known"),
            F.sum(F.log10(seen / total)).alias("_base"),
            F.sum(F.log10(seen / rare_total)).alias("_score"),
        )
    )
    plus = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    return scored.join(rest, "_row", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        plus("n_frequent", "_known").alias("n_known"),
        F.lit(model.value.all_tokens).cast("long").alias("train_tokens"),
        plus("base", "_base").alias("base_score"),
        plus("score", "_score").alias("score"),
    )


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is left out of training, to measure the model on."""
    return F.crc32(F.col(id_col).cast("string")) % 7 == 2


def score_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every document under a model of those not held out."""
    docs = read_table(spark, folder, "documents")
    scores = score_documents(docs, docs.where(~held_out()))
    return scores.select("doc_id", held_out().alias("held_out"), *scores.columns[1:])
