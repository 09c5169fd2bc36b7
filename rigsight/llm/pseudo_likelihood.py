"""Score texts by masked pseudo-likelihood under a small bidirectional network.

Tokens are frequent pieces of words, learned from the corpus; a word's first piece starts
with a blank, and characters outside the vocabulary are spelled in UTF-8 bytes. The network
predicts each token from the tokens on both sides. The sum of the log-probabilities of all
tokens scores a text: fluent text in the languages of the corpus scores high, noise low.

The network is trained on every token of the corpus. The texts are dealt into turns; in each
turn every partition trains a copy of the network on its texts, and the copies are averaged.

A token's probability is that of its class times that within the class, so that the work
for each token grows with the root of the vocabulary. Texts follow each other in one stream
with edges between them: neighbouring tokens share most of their neighbours, so each token's
inputs are looked up once and not once for each place.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigsight.llm.storage import written

#: Classes of tokens and tokens in a class.
CLASSES, MEMBERS = 32, 128
TOKENS = CLASSES * MEMBERS
#: Token 0 is the text's edge, the next 256 are bytes, the rest pieces.
FIRST_PIECE = 257
#: Most characters of a piece of a word; whole words may be longer.
PIECE_CHARS, WORD_CHARS = 4, 16
#: Pieces that compete for each place in the vocabulary.
CANDIDATES = 3
#: Tokens on either side that a prediction sees.
REACH = 4
INPUTS, HIDDEN = 16, 31
#: Tokens from the first to the last neighbour, and the inputs among theirs that a prediction sees.
WINDOW = 2 * REACH + 1
AROUND = np.delete(np.arange(WINDOW * INPUTS), np.s_[REACH * INPUTS : (REACH + 1) * INPUTS])
#: Bound of the weights of outputs, which keeps their exponentials within what a float can hold.
MOST_WEIGHT = np.float32(2.5)
#: Times that the copies are averaged in a pass over the corpus.
TURNS = 4
#: Tokens in a training step, edges included.
BATCH = 2048
RATE = 0.1
#: Weights that are changed together, few enough for a processor's cache.
STEPPED = 16_384
#: Tokens that are scored together, about.
SCORED = 16_384
#: A worker keeps the spelling or the count of so many words at most, none of them longer than this.
KEPT_WORDS, KEPT_CHARS = 300_000, 64
#: Most characters of words that are cut into pieces together.
CUT_CHARS = 200_000
#: Values of the network that are averaged together, and groups of copies that are averaged first.
BLOCK, GROUPS = 20_000, 256

Network = dict[str, np.ndarray]
_EDGE = np.zeros(REACH, np.int32)


class Speller(dict):
    """The tokens of each word, two bytes each, by the longest known piece from left to right."""

    def __init__(self, pieces: Iterable[str]):
        self._pieces = {piece: np.uint16(FIRST_PIECE + at).tobytes() for at, piece in enumerate(pieces)}
        # how the long pieces begin: elsewhere only short ones need to be looked up
        self._long = {piece[: PIECE_CHARS + 1] for piece in self._pieces if len(piece) > PIECE_CHARS}

    def spell(self, word: str) -> bytes:
        marked, at, found = f" {word}", 0, []
        known, long, size = self._pieces.get, self._long, len(marked)
        while at < size:
            most = WORD_CHARS if marked[at : at + PIECE_CHARS + 1] in long else PIECE_CHARS
            for end in range(min(size, at + most), at, -1):
                if token := known(marked[at:end]):
                    found.append(token)
                    break
            else:
                end = at + 1
                found.append((np.frombuffer(marked[at].encode("utf-8", "replace"), np.uint8) + np.uint16(1)).tobytes())
            at = end
        return b"".join(found)

    def __missing__(self, word: str) -> bytes:
        tokens = self.spell(word)
        if len(word) <= KEPT_CHARS:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = tokens
        return tokens

    def packed(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or "").split()))

    def tokens(self, text: str | None) -> np.ndarray:
        return np.frombuffer(self.packed(text), np.uint16).astype(np.int32)


def _word_counts(docs: DataFrame) -> DataFrame:
    """How often each ``word`` occurs in all texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                words.update((text.as_py() or "").split())
                if len(words) > KEPT_WORDS:
                    yield _counts(words)
                    words.clear()
        yield _counts(words)

    return docs.select("text").mapInArrow(counted, "piece string, count long").groupBy(F.col("piece").alias("word")).agg(F.sum("count").alias("count"))


def _counts(found: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["piece", "count"])


def _short_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the pieces of words up to ``PIECE_CHARS``; a word counts each piece once."""
    found: Counter[str] = Counter()
    for batch in batches:
        words, counts = batch["word"].to_pylist(), batch["count"].to_numpy()
        edges = np.cumsum([0, *(len(word) + 1 for word in words)])
        start = 0
        while start < len(words):
            # a longer word stands alone
            end = max(start + 1, int(np.searchsorted(edges, edges[start] + CUT_CHARS, "right")) - 1)
            for piece, count in _pieces_of(words[start:end], counts[start:end]):
                found[piece] += count
            start = end
            if len(found) > KEPT_WORDS:
                yield _counts(found)
                found.clear()
    yield _counts(found)


def _pieces_of(words: list[str], counts: np.ndarray) -> Iterator[tuple[str, int]]:
    """The short pieces of some words, each with the summed counts of the words that hold it."""
    marked = "".join(f" {word}" for word in words)
    if len(marked) > CUT_CHARS:
        # a single word, with far fewer distinct pieces than places
        yield from ((piece, int(counts[0])) for piece in {marked[at : at + size] for size in range(1, PIECE_CHARS + 1) for at in range(len(marked) - size + 1)})
        return
    chars = np.frombuffer(marked.encode("utf-32-le"), np.uint32).astype(np.int64)
    of = np.cumsum(chars == ord(" ")) - 1
    pieces = chars
    for size in range(1, PIECE_CHARS + 1):
        if size > 1:
            # a piece is the number of the one before it and its last character
            pieces = (pieces[:-1] << 21) | chars[size - 1 :]
        distinct, pieces = np.unique(pieces, return_inverse=True)
        starts = np.flatnonzero(of[: len(pieces)] == of[size - 1 :])
        held = np.sort(pieces[starts] * len(words) + of[starts])
        held = held[np.diff(held, prepend=-1) > 0]
        sums = np.bincount(held // len(words), counts[held % len(words)], len(distinct))
        places = np.zeros(len(distinct), np.int64)
        places[pieces[starts]] = starts
        for at in np.flatnonzero(sums).tolist():
            place = int(places[at])
            yield marked[place : place + size], int(sums[at])


def learn_pieces(docs: DataFrame) -> list[str]:
    """The pieces that spell the words of all texts with few tokens, the most used first.

    Pieces that cover many characters are candidates. All words are spelled with them, and
    those that are used most often stay.
    """
    words = written(_word_counts(docs), "words")
    places, ddl = TOKENS - FIRST_PIECE, "piece string, count long"
    whole = words.where(F.length("word").between(PIECE_CHARS, WORD_CHARS - 1)).select(F.concat(F.lit(" "), "word").alias("piece"), "count")
    counts = words.mapInArrow(_short_pieces, ddl).groupBy("piece").agg(F.sum("count").alias("count")).union(whole)
    best = counts.orderBy((F.col("count") * F.length("piece")).desc(), "piece").limit(CANDIDATES * places)
    candidates = [row["piece"] for row in best.collect()]

    def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        speller, uses = Speller(candidates), np.zeros(FIRST_PIECE + len(candidates), np.int64)
        for batch in batches:
            spelled = [speller.spell(word.as_py()) for word in batch["word"]]
            counts = np.repeat(batch["count"].to_numpy(), [len(tokens) // 2 for tokens in spelled])
            uses += np.bincount(np.frombuffer(b"".join(spelled), np.uint16), counts, len(uses)).astype(np.int64)
        yield _counts(Counter(dict(zip(candidates, uses[FIRST_PIECE:].tolist()))))

    chosen = words.mapInArrow(used, ddl).groupBy("piece").agg(F.sum("count").alias("count")).where("count > 0")
    return [row["piece"] for row in chosen.orderBy(F.col("count").desc(), "piece").limit(places).collect()]


def new_network(seed: int = 7) -> Network:
    random = np.random.default_rng(seed)
    shapes = {
        "inputs": ((TOKENS, INPUTS), 0.3),
        "hidden": ((2 * REACH * INPUTS, HIDDEN), 0.1),
        "hidden_bias": ((HIDDEN,), 0),
        # the last weight of each output is its bias
        "classes": ((CLASSES, HIDDEN + 1), 0.1),
        "members": ((CLASSES, MEMBERS, HIDDEN + 1), 0.1),
    }
    return {name: random.normal(0, spread, shape).astype(np.float32) for name, (shape, spread) in shapes.items()}


def _chosen(raised: np.ndarray, outputs: np.ndarray, learn: bool) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-probability of one output in each row of ``raised``, which is changed in place.

    If asked, ``raised`` becomes the slopes of the negative log-probabilities but for a factor of each row, which is returned.
    """
    np.exp(raised, out=raised)
    sums = raised @ np.ones(raised.shape[1], raised.dtype)
    places = np.arange(0, raised.size, raised.shape[1]) + outputs
    flat = raised.reshape(-1)
    found = flat[places]
    if learn:
        flat[places] = found - sums
    return np.log(found) - np.log(sums), (1 / sums)[:, None] if learn else None


def _windows(values: np.ndarray, first: int, size: int) -> np.ndarray:
    """The windows around every ``WINDOW``-th of ``size`` places, which do not overlap: a view with one row for each."""
    count = len(range(first, size, WINDOW))
    return values[first : first + count * WINDOW].reshape(count, WINDOW * values.shape[1])


def stream(texts: Iterable[np.ndarray]) -> np.ndarray:
    """The tokens of all texts in a row, with edges before, between and after them."""
    return np.concatenate([_EDGE, *chain.from_iterable((tokens, _EDGE) for tokens in texts)])


def evaluate(network: Network, tokens: np.ndarray, learn: bool = False) -> tuple[np.ndarray, Network]:
    """Log-probability of each token of a stream but the first and last ``REACH``, which are neighbours only.

    Edges have 0. If asked, also gradients of the mean negative log-probability.
    """
    size = len(tokens) - 2 * REACH
    inputs = network["inputs"].take(tokens, 0)
    # the token in the middle of a window has no weight, and the last hidden value is always 1
    weights = np.zeros((WINDOW * INPUTS, HIDDEN + 1), inputs.dtype)
    weights[AROUND, :HIDDEN] = network["hidden"]
    all_hidden = np.empty((size, HIDDEN + 1), inputs.dtype)
    for first in range(min(WINDOW, size)):
        np.matmul(_windows(inputs, first, size), weights, out=all_hidden[first::WINDOW])
    all_hidden += np.append(network["hidden_bias"], inputs.dtype.type(0))
    np.tanh(all_hidden, out=all_hidden)
    all_hidden[:, HIDDEN] = 1
    # equal tokens follow each other, and so do those of a class
    middle = tokens[REACH : REACH + size]
    order = np.argsort(middle.astype(np.uint16), kind="stable")[size - np.count_nonzero(middle) :]
    hidden = all_hidden.take(order, 0)
    classes, members = np.divmod(middle[order], MEMBERS)
    edges = np.searchsorted(classes, np.arange(CLASSES + 1)).tolist()
    parts = [(of, slice(*ends)) for of, ends in enumerate(pairwise(edges)) if ends[0] < ends[1]]
    of_classes = hidden @ network["classes"].T
    of_members = np.empty((len(order), MEMBERS), inputs.dtype)
    for of, part in parts:
        np.matmul(hidden[part], network["members"][of].T, out=of_members[part])
    found, class_share = _chosen(of_classes, classes, learn)
    found_members, member_share = _chosen(of_members, members, learn)
    result = np.zeros(size, inputs.dtype)
    result[order] = found + found_members
    if not learn:
        return result, {}
    by_members, back = np.zeros_like(network["members"]), np.empty_like(hidden)
    shared = hidden * member_share
    for of, part in parts:
        np.matmul(of_members[part].T, shared[part], out=by_members[of])
        np.matmul(of_members[part], network["members"][of], out=back[part])
    back *= member_share
    from_classes = of_classes @ network["classes"]
    from_classes *= class_share
    back += from_classes
    back *= 1 - hidden * hidden
    all_back = np.zeros_like(all_hidden)
    all_back[order] = back
    by_hidden, to_inputs = np.zeros_like(weights), np.zeros_like(inputs)
    for first in range(min(WINDOW, size)):
        part = all_back[first::WINDOW]
        by_hidden += _windows(inputs, first, size).T @ part
        around = _windows(to_inputs, first, size)
        around += part @ weights.T
    by_token = np.argsort(tokens.astype(np.uint16), kind="stable")
    ascending = tokens[by_token]
    starts = np.flatnonzero(np.diff(ascending, prepend=-1))
    by_inputs = np.zeros_like(network["inputs"])
    by_inputs[ascending[starts]] = np.add.reduceat(to_inputs.take(by_token, 0), starts)
    gradient = {
        "inputs": by_inputs,
        "hidden": by_hidden[AROUND, :HIDDEN],
        "hidden_bias": all_back.sum(0)[:HIDDEN],
        "classes": of_classes.T @ (hidden * class_share),
        "members": by_members,
    }
    for values in gradient.values():
        values /= len(order)
    return result, gradient


@dataclass
class Training:
    """A network and the sums of its squared gradients, which set the length of each step."""

    network: Network
    squares: Network
    seen: int = 0

    def step(self, tokens: np.ndarray) -> None:
        count = int(np.count_nonzero(tokens[REACH:-REACH]))
        if not count:
            return
        for name, gradient in evaluate(self.network, tokens, learn=True)[1].items():
            every = [values.reshape(-1) for values in (self.network[name], self.squares[name], gradient)]
            for at in range(0, gradient.size, STEPPED):
                weights, squares, slopes = (values[at : at + STEPPED] for values in every)
                squares += slopes * slopes
                slopes *= np.float32(RATE)
                slopes /= np.sqrt(squares) + np.float32(1e-6)
                weights -= slopes
                if name in ("classes", "members"):
                    np.clip(weights, -MOST_WEIGHT, MOST_WEIGHT, out=weights)
        self.seen += count

    def read(self, texts: Iterable[np.ndarray]) -> None:
        """Train on every token of some texts, once."""
        held, size = [], 0
        for tokens in texts:
            held.append(tokens)
            size += len(tokens) + REACH
            if size >= BATCH:
                self._read_together(held)
                held, size = [], 0
        self._read_together(held)

    def _read_together(self, texts: list[np.ndarray]) -> None:
        together = stream(texts)
        size = len(together) - 2 * REACH
        steps = max(1, round(size / BATCH))
        for step in range(steps):
            self.step(together[size * step // steps : size * (step + 1) // steps + 2 * REACH])


def _flat(*networks: Network) -> np.ndarray:
    return np.concatenate([network[name].ravel() for network in networks for name in sorted(network)])


def _shaped(flat: np.ndarray, like: Network) -> Network:
    names = sorted(like)
    ends = np.cumsum([like[name].size for name in names])
    return {name: part.reshape(like[name].shape).copy() for name, part in zip(names, np.split(flat, ends))}


def _average(group: pa.Table) -> pa.Table:
    """The average of one block of values over all copies, weighted by the tokens they have seen."""
    total, seen = 0, sum(group["seen"].to_pylist())
    for weight, values in zip(group["seen"].to_pylist(), group["part"]):
        total = total + np.frombuffer(values.as_py(), np.float32) * (weight / seen)
    return pa.table({"block": group["block"][:1], "seen": pa.array([seen], pa.int64()), "part": pa.array([total.astype(np.float32).tobytes()], pa.binary())})


@dataclass(frozen=True)
class LanguageModel:
    """The vocabulary, the network and how many tokens it was trained on."""

    pieces: list[str]
    network: Network
    seen: int = 0


def _spelled(docs: DataFrame, pieces: list[str]) -> DataFrame:
    """``doc_id`` and ``tokens`` of every text, two bytes each."""

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        speller = Speller(pieces)
        for batch in batches:
            found = [speller.packed(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.binary())], ["doc_id", "tokens"])

    return docs.select("doc_id", "text").mapInArrow(spelled, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, tokens binary")


def _unpacked(texts: pa.Array) -> Iterator[np.ndarray]:
    return (np.frombuffer(text.as_py(), np.uint16).astype(np.int32) for text in texts)


def _train(texts: DataFrame, pieces: list[str], turns: int) -> LanguageModel:
    network = new_network()
    squares, all_seen = {name: np.zeros_like(values) for name, values in network.items()}, 0
    for turn in range(turns):

        def trained(batches: Iterator[pa.RecordBatch], turn: int = turn, network: Network = network, squares: Network = squares) -> Iterator[pa.RecordBatch]:
            copy = Training(*({name: values.copy() for name, values in start.items()} for start in (network, squares)))
            rows = chain.from_iterable(batch["tokens"] for batch in batches)
            copy.read(_unpacked(text for number, text in enumerate(rows) if number % turns == turn))
            if copy.seen:
                flat = _flat(copy.network, copy.squares)
                parts = [flat[at : at + BLOCK].tobytes() for at in range(0, len(flat), BLOCK)]
                columns = [pa.array(range(len(parts)), pa.int64()), pa.array([copy.seen] * len(parts), pa.int64()), pa.array(parts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["block", "seen", "part"])

        ddl = "block long, seen long, part binary"
        copies = texts.select("tokens").mapInArrow(trained, ddl)
        some = copies.groupBy("block", F.pmod(F.spark_partition_id(), F.lit(GROUPS)).alias("group")).applyInArrow(_average, ddl)
        # one row per block of the network
        blocks = sorted(some.groupBy("block").applyInArrow(_average, ddl).collect())
        if blocks:
            flat = np.concatenate([np.frombuffer(row["part"], np.float32) for row in blocks])
            half = len(flat) // 2
            network, squares = _shaped(flat[:half], network), _shaped(flat[half:], squares)
            all_seen += blocks[0]["seen"]
    return LanguageModel(pieces, network, all_seen)


def train(docs: DataFrame, turns: int = TURNS) -> LanguageModel:
    """A model trained on all texts; without any text the network stays as it began."""
    pieces = learn_pieces(docs)
    return _train(written(_spelled(docs, pieces), "tokens"), pieces, turns)


def likelihoods(network: Network, texts: Iterable[np.ndarray]) -> Iterator[tuple[int, float]]:
    """Number of tokens and log-likelihood of each text; short texts are scored together, long ones in pieces."""

    def sums(held: list[np.ndarray]) -> Iterator[tuple[int, float]]:
        together = stream(held)
        each = np.concatenate([evaluate(network, together[at : at + SCORED + 2 * REACH])[0] for at in range(0, len(together) - 2 * REACH, SCORED)] or [np.empty(0)])
        start = 0
        for tokens in held:
            yield len(tokens), float(each[start : start + len(tokens)].sum(dtype=np.float64))
            start += len(tokens) + REACH

    held, size = [], 0
    for tokens in texts:
        held.append(tokens)
        size += len(tokens) + REACH
        if size >= SCORED:
            yield from sums(held)
            held, size = [], 0
    if held:
        yield from sums(held)


def _scored(texts: DataFrame, network: Network) -> DataFrame:
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(likelihoods(network, _unpacked(batch["tokens"])))
            counts, sums = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.int64()), pa.array(sums, pa.float64())], ["doc_id", "n_tokens", "log_likelihood"])

    rows = texts.mapInArrow(scored, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_tokens long, log_likelihood double")
    return rows.withColumn("mean", F.when(F.col("n_tokens") > 0, F.col("log_likelihood") / F.col("n_tokens")))


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``log_likelihood`` and its ``mean`` per token, of every document.

    A text without words, or a null one, has no tokens, log-likelihood 0 and no mean. Each
    row stands alone: repeated rows repeat, an empty table gives an empty result.
    """
    return _scored(_spelled(docs, model.pieces), model.network)


def score_corpus(docs: DataFrame, turns: int = TURNS) -> DataFrame:
    """``score`` of every document by a model trained on the same documents, which are spelled only once."""
    pieces = learn_pieces(docs)
    texts = written(_spelled(docs, pieces), "tokens")
    return _scored(texts, _train(texts, pieces, turns).network)
