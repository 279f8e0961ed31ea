"""A hidden Markov language model over words, trained by Baum-Welch on all documents of a corpus.

Spark counts the words of the whole corpus. The most frequent words are symbols of the model; every other word belongs to
the class of its last two bytes, which is a symbol too, and has its share of the class by its smoothed count (an unseen
word counts once). The model is thus a proper distribution over any text, while its tables stay bounded.

Each round of training runs the forward and backward recursions over consecutive runs of every text and adds up expected
counts per symbol across partitions; only these sums, one row per symbol, reach Spark's driver. After the last round every
word without a symbol of its own gets its expected counts by state as well, in a table that grows with the vocabulary: they
tell how much likelier than its class share the word is in each state.

Scoring runs the scaled forward recursion over each whole text, which gives its exact likelihood. Texts are scored in groups of
bounded size, and every word of that table is sent once to each group that needs it. The groups are dealt into a few parts
that are scored in turn, so that the disk holds only one part of what is sent.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.tables import brief_shuffles, stored

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_CLASSES = 256
_RUN = 128
_SHARE = 32_767  # a word's shares by state are stored as whole numbers up to this
_END = b""  # no word is empty
_PARTS = 3  # the texts are scored in so many parts, one after the other


def _words(text: str | None) -> list[bytes]:
    """Lower-cased words and the end mark."""
    return [*(text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split(), _END]


def _identified(words: Collection[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash and class of every word."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    tails = np.fromiter((zlib.crc32(w[-2:]) for w in words), np.int64, len(words))
    return (hashes ^ np.uint64(1 << 63)).view(np.int64), tails % _CLASSES


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` (hash), ``class`` and ``n`` for every distinct word of the texts, end marks included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def rows():
            hashes, classes = _identified(counts)
            out = pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(classes.astype(np.int32)),
                                              pa.array(counts.values(), pa.int64())], names=["word", "class", "n"])
            counts.clear()
            return out

        for batch in batches:
            for text_ in batch.column(0):
                counts.update(_words(text_.as_py()))
                if len(counts) > 200_000:
                    yield rows()
        yield rows()

    return (docs.select(F.col(text)).mapInArrow(run, "word long, class int, n long")
            .groupBy("word", "class").agg(F.sum("n").alias("n")))


@dataclass
class _Lexicon:
    """The most frequent words, which are symbols of their own, and the mass of the classes of all others."""

    word: np.ndarray  # sorted hashes
    n: np.ndarray
    symbol: np.ndarray
    symbols: int
    mass: np.ndarray  # of each class: smoothed counts of its words without a symbol
    tokens: int
    distinct: int
    unigram: np.ndarray  # share of each symbol


def _lexicon(vocabulary: DataFrame, own_symbols: int) -> _Lexicon:
    own = vocabulary.orderBy(F.desc("n"), "word").limit(own_symbols).toPandas()
    masses = vocabulary.groupBy("class").agg(F.sum(F.col("n") + 1).alias("mass"), F.sum("n").alias("n"),
                                             F.count("*").alias("words")).toPandas()
    tokens, distinct = int(masses["n"].sum()), int(masses["words"].sum())
    mass, plain = np.ones(_CLASSES), np.zeros(_CLASSES)
    mass[masses["class"]] += masses["mass"]
    plain[masses["class"]] += masses["n"]
    np.subtract.at(mass, own["class"].to_numpy(np.int64), own["n"].to_numpy() + 1)
    np.subtract.at(plain, own["class"].to_numpy(np.int64), own["n"].to_numpy())
    order = np.argsort(own["word"].to_numpy(np.int64))
    share = np.concatenate([own["n"].to_numpy(float), plain]) + 0.5
    return _Lexicon(own["word"].to_numpy(np.int64)[order], own["n"].to_numpy(np.int64)[order], order,
                    len(own) + _CLASSES, mass, tokens, distinct, share / share.sum())


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class _Reader:
    """Turns texts into symbols; remembers the words it has met."""

    def __init__(self, lexicon: _Lexicon):
        self.lexicon = lexicon
        self.index = _Numbers()
        self.table = np.zeros((0, 2))  # symbol, log10(count + 1) of words with their own
        self.hashes = np.zeros(0, np.int64)

    def read(self, texts: list[list[bytes]]) -> list[np.ndarray]:
        """The places of each text's words in ``table`` and ``hashes``."""
        if len(self.index) > 200_000:
            self.__init__(self.lexicon)
        lex = self.lexicon
        places = [np.fromiter(map(self.index.__getitem__, words), np.int64, len(words)) for words in texts]
        hashes, classes = _identified(list(islice(self.index, len(self.hashes), None)))
        symbol, count = lex.symbols - _CLASSES + classes, np.zeros(len(hashes))
        if len(lex.word):
            at = np.minimum(np.searchsorted(lex.word, hashes), len(lex.word) - 1)
            found = lex.word[at] == hashes
            symbol = np.where(found, lex.symbol[at], symbol)
            count = np.where(found, np.log10(lex.n[at] + 1.0), 0.0)
        self.table = np.concatenate([self.table, np.stack([symbol, count], axis=1)])
        self.hashes = np.concatenate([self.hashes, hashes])
        return places


def _symbols(text: Column, lexicon: _Lexicon) -> Column:
    """Per text its symbols, the sum of log10(count + 1) over words with their own, and the hashes of all other words."""

    @F.arrow_udf("symbols binary, counts double, classed array<long>")
    def of(column: pa.Array) -> pa.Array:
        reader = _Reader(lexicon)
        kinds = (pa.binary(), pa.float64(), pa.list_(pa.int64()))
        out: list[list] = [[] for _ in kinds]
        for start in range(0, len(column), 2000):
            for at in reader.read([_words(t.as_py()) for t in column.slice(start, 2000)]):
                rows = reader.table[at]
                classed = rows[:, 0] >= lexicon.symbols - _CLASSES
                for values, x in zip(out, (rows[:, 0].astype("<u2").tobytes(), rows[:, 1].sum(), reader.hashes[at[classed]])):
                    values.append(x)
        return pa.StructArray.from_arrays([pa.array(v, k) for v, k in zip(out, kinds)],
                                          names=["symbols", "counts", "classed"])

    return of(text)


@dataclass
class HiddenMarkovModel:
    start: np.ndarray  # of each state
    moves: np.ndarray  # state to state
    emits: np.ndarray  # symbol by state


def _initial(lexicon: _Lexicon, states: int) -> HiddenMarkovModel:
    rng = np.random.default_rng(states)
    emits = lexicon.unigram[:, None] * np.exp(rng.normal(0, 1, (lexicon.symbols, states)))
    moves = np.full((states, states), 0.2 / states) + 0.8 * np.eye(states)
    return HiddenMarkovModel(np.full(states, 1 / states), moves, emits / emits.sum(axis=0))


def _longer(sizes: np.ndarray, length: int) -> list[int]:
    """How many of the sizes, which fall, are above 0, 1, ... ``length`` - 1."""
    return np.searchsorted(-sizes, -np.arange(length), side="left").tolist()


def _pairs(states: int) -> list[np.ndarray]:
    """Products of rows with all of these, in turn, put each row's sum in all its columns.

    They add two columns at a time. For short rows this is much faster than a sum along the row and broadcasting it.
    """
    found, width = [], states
    while width > 2:
        found.append((np.arange(width)[:, None] // 2 == np.arange((width + 1) // 2)).astype(np.float32))
        width = (width + 1) // 2
    return [*found, np.ones((width, states), np.float32)]


def _posteriors(runs: np.ndarray, sizes: np.ndarray, model: HiddenMarkovModel) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each state at every place of a block of runs (place, run, state), and the expected moves."""
    n, length = runs.shape
    states = len(model.start)
    moves = model.moves.astype(np.float32)
    seen = model.emits.astype(np.float32).take(runs.T, axis=0)
    forward, scale = np.empty_like(seen), np.empty_like(seen)
    pairs = _pairs(states)
    state = np.broadcast_to(model.start.astype(np.float32), (n, states))
    for t in range(length):
        state = (state if t == 0 else state @ moves) * seen[t]
        scale[t] = np.maximum(reduce(np.matmul, pairs, state), 1e-30)
        state = np.divide(state, scale[t], out=forward[t])
    by_size = np.argsort(-sizes, kind="stable")
    reach = _longer(sizes[by_size], length)
    back = np.ones((n, states), np.float32)
    crossed = np.zeros((states, states))
    for t in range(length - 1, 0, -1):
        ended = by_size[reach[t]:]
        ahead = seen[t] * back / scale[t]
        ahead[ended] = 0
        crossed += forward[t - 1].T @ ahead
        forward[t] *= back
        forward[t, ended] = 0
        back = ahead @ moves.T
        back[ended] = 1
    forward[0] *= back
    return forward, crossed * model.moves


def _expected(runs: np.ndarray, sizes: np.ndarray, model: HiddenMarkovModel) -> np.ndarray:
    """Expected counts of a block of runs: rows are symbols, then the states moved from, then the start."""
    found, moved = _posteriors(runs, sizes, model)
    symbols, weight = runs.T.reshape(-1), found.reshape(-1, len(model.start))
    by_symbol = np.stack([np.bincount(symbols, w, len(model.emits)) for w in weight.T], axis=1)
    return np.concatenate([by_symbol, moved, found[0].sum(axis=0, dtype=float)[None]])


def _runs(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts cut into runs, one a row; the size of each run; and where each token lies in the flattened rows."""
    sizes = np.array([len(t) for t in texts])
    pieces = -(-sizes // _RUN)
    table = np.zeros(int(pieces.sum()) * _RUN, np.int64)
    places = np.arange(sizes.sum()) + np.repeat((np.cumsum(pieces) - pieces) * _RUN - (np.cumsum(sizes) - sizes), sizes)
    table[places] = np.concatenate(texts)
    left = np.repeat(sizes, pieces) - _RUN * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    return table.reshape(-1, _RUN), np.minimum(left, _RUN), places


def _round(texts: DataFrame, model: HiddenMarkovModel, lexicon: _Lexicon) -> HiddenMarkovModel:
    states = len(model.start)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((lexicon.symbols + states + 1, states))
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                table, sizes, _ = _runs([np.frombuffer(b.as_py(), "<u2") for b in batch.column(0).slice(start, 1000)])
                for at in range(0, len(table), 2048):
                    total += _expected(table[at:at + 2048], sizes[at:at + 2048], model)
        used = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(total[used, s]) for s in range(states))],
                                         names=["item", *(f"s{s}" for s in range(states))])

    schema = "item long, " + ", ".join(f"s{s} double" for s in range(states))
    with brief_shuffles(texts.sparkSession):
        sums = (texts.select("symbols").mapInArrow(run, schema).groupBy("item")
                .agg(*[F.sum(f"s{s}").alias(f"s{s}") for s in range(states)]).toPandas())
    total = np.zeros((lexicon.symbols + states + 1, states))
    total[sums["item"]] = sums.drop(columns="item")
    emits = total[:lexicon.symbols] + lexicon.unigram[:, None] * 100  # a state needs evidence to leave the average
    moves, start = total[lexicon.symbols:-1] + 1, total[-1] + 1
    return HiddenMarkovModel(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))


def _word_states(texts: DataFrame, vocabulary: DataFrame, model: HiddenMarkovModel, lexicon: _Lexicon) -> DataFrame:
    """``word``, ``class``, ``n`` and ``shares`` (of each state, in parts of ``_SHARE``) of all words without a symbol."""
    states, first = len(model.start), lexicon.symbols - _CLASSES
    names = [f"s{s}" for s in range(states)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                symbols = [np.frombuffer(b.as_py(), "<u2") for b in part.column(0)]
                table, sizes, places = _runs(symbols)
                classed = np.concatenate(symbols) >= first
                wanted, weight = places[classed], np.empty((int(classed.sum()), states), np.float32)
                for at in range(0, len(table), 2048):
                    found = _posteriors(table[at:at + 2048], sizes[at:at + 2048], model)[0]
                    low, high = np.searchsorted(wanted, (at * _RUN, (at + 2048) * _RUN))
                    run_, place = np.divmod(wanted[low:high] - at * _RUN, _RUN)
                    weight[low:high] = found[place, run_]
                words, of = np.unique(part.column(1).flatten().to_numpy(zero_copy_only=False), return_inverse=True)
                # In whole 256ths their sums don't depend on the order, and they take little room.
                weight = np.rint(weight * 256) / 256
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words, pa.int64()),
                     *(pa.array(np.bincount(of, w, len(words)).astype(float)) for w in weight.T)], names=["word", *names])

    schema = "word long, " + ", ".join(f"{s} double" for s in names)
    sums = (texts.select("symbols", "classed").mapInArrow(run, schema).groupBy("word")
            .agg(*[F.sum(s).alias(s) for s in names]))
    total = F.greatest(sum((F.col(s) for s in names), F.lit(0.0)), F.lit(1 / 256))
    return sums.join(vocabulary, "word").select(
        "word", "class", "n", F.array(*[F.round(F.col(s) / total * _SHARE).cast("short") for s in names]).alias("shares"))


def _class_states(words: DataFrame, states: int) -> np.ndarray:
    """Share of each state in the words of each class."""
    sums = words.groupBy("class").agg(F.sum("n"), *[F.sum(F.col("n") * F.col("shares")[s] / _SHARE) for s in range(states)])
    found = np.zeros((_CLASSES, states))
    for class_, n, *by_state in sums.collect():
        found[class_] = np.array(by_state) / n
    return found


def log_likelihood(texts: list[np.ndarray], model: HiddenMarkovModel, factors: np.ndarray | None = None,
                   factor: list[np.ndarray] | None = None) -> np.ndarray:
    """log10 probability of each whole symbol sequence, by the scaled forward recursion.

    ``factor`` names for every token the row of ``factors`` that its emission in each state is multiplied by.
    """
    sizes = np.array([len(t) for t in texts])
    order = np.argsort(-sizes, kind="stable")
    flat, first = np.concatenate([texts[i] for i in order]), np.cumsum(sizes[order]) - sizes[order]
    by = None if factor is None else np.concatenate([factor[i] for i in order])
    total = np.zeros(len(texts))
    every = np.ones((len(model.start), len(model.start)))  # a product with it puts a row's sum in all its columns
    state = model.start
    for t, n in enumerate(_longer(sizes[order], sizes.max())):
        at = first[:n] + t
        state = model.emits.take(flat[at], axis=0) * (state if t == 0 else state[:n] @ model.moves)
        if by is not None:
            state *= factors.take(by[at], axis=0)
        scale = state @ every
        total[:n] += np.log10(scale[:, 0])
        state /= scale
    out = np.empty(len(texts))
    out[order] = total
    return out


def _needed_words(texts: DataFrame) -> DataFrame:
    """``group`` and ``word``: the words without a symbol that each group of texts holds, a few of them more than once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, of = np.unique(batch.column(0).to_numpy(), return_inverse=True)
            words = batch.column(1)
            for i, group in enumerate(groups):
                own = np.unique(words.take(pa.array(np.flatnonzero(of == i))).flatten().to_numpy(zero_copy_only=False))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), group)), pa.array(own, pa.int64())],
                                                 names=["group", "word"])

    return texts.select("group", "classed").mapInArrow(run, "group long, word long")


def _figures(texts: DataFrame, words: DataFrame, of_class: np.ndarray, model: HiddenMarkovModel,
             lexicon: _Lexicon) -> DataFrame:
    """``row``, ``n_tokens``, ``n_known``, ``counts`` (sum of log10(count + 1)) and ``likelihood`` of every text.

    A word counts once more than it occurs, in each state by the state's share in the class. So in every state the words of
    a class, an unseen one included, still share the class's whole probability.
    """
    first, states = lexicon.symbols - _CLASSES, len(model.start)
    mass = np.log10(lexicon.mass)

    def score_group(texts_: pa.Table, known: pa.Table) -> pa.Table:
        hashes, one = np.unique(known["word"].to_numpy(), return_index=True)
        known = known.take(pa.array(one))
        n, class_ = known["n"].to_numpy().astype(float), known["class"].to_numpy()
        shares = known["shares"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, states) / _SHARE
        base = of_class[class_]
        factors = np.ones((len(hashes) + 1, states))
        factors[1:] += n[:, None] * np.where(base > 0, shares / np.maximum(base, 1e-300), 1)
        counts = np.append(0.0, np.log10(n + 1))
        # The whole group at once: the recursion takes as many steps as its longest text has tokens.
        symbols = [np.frombuffer(t.as_py(), "<u2") for t in texts_["symbols"]]
        sizes = np.array([len(t) for t in symbols])
        flat, text = np.concatenate(symbols), np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        at = np.flatnonzero(flat >= first)
        factor = np.zeros(len(flat), np.int32)
        if len(hashes):
            own = texts_["classed"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
            place = np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)
            factor[at] = np.where(hashes[place] == own, place + 1, 0)
        likelihood = log_likelihood(symbols, model, factors, np.split(factor, np.cumsum(sizes)[:-1]))
        likelihood -= np.bincount(text[at], mass[flat[at] - first], len(sizes))
        unseen = np.bincount(text[at], factor[at] == 0, len(sizes)).astype(np.int64)
        return pa.table([texts_["row"], pa.array(sizes), pa.array(sizes - unseen),
                         pa.array(texts_["counts"].to_numpy() + np.bincount(text[at], counts[factor[at]], len(sizes))),
                         pa.array(likelihood)], names=["row", "n_tokens", "n_known", "counts", "likelihood"])

    found = _needed_words(texts).join(words, "word").groupBy("group")
    return texts.select("group", "row", "symbols", "counts", "classed").groupBy("group").cogroup(found).applyInArrow(
        score_group, "row long, n_tokens long, n_known long, counts double, likelihood double")


def score(docs: DataFrame, trains: Column, states: int = 8, rounds: int = 6, own_symbols: int = 16_384,
          text: str = "text") -> DataFrame:
    """Train on the rows where ``trains`` is true and score all rows of ``docs``.

    Returns the columns of ``docs`` without the text, and ``n_tokens`` (words and the end mark), ``n_known`` (tokens
    that occur in training texts), ``train_tokens``, ``base_score`` (log10 probability by smoothed word counts alone) and
    ``score`` (by the model). ``own_symbols`` bounds the words that every round of training tells apart; all others learn their
    states after the last round.

    Null texts count as empty and hold only the end mark; a null in ``trains`` is false. Without training texts all words
    are unseen and the scores are still defined. Repeated rows are scored alike, an empty table gives no rows, and
    existing columns with the added names are replaced.
    """
    kept = [c for c in docs.columns if c not in (text, "n_tokens", "n_known", "train_tokens", "base_score", "score")]
    vocabulary = stored(count_words(docs.filter(trains), text), "word_counts")
    with brief_shuffles(docs.sparkSession):
        lexicon = _lexicon(vocabulary, own_symbols)
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.coalesce(trains, F.lit(False)).alias("trains"),
                              (F.struct(*kept) if kept else F.lit(None).cast("int")).alias("kept"),
                              _symbols(F.col(text), lexicon).alias("text")), "word_symbols")
    # Groups of up to 4,096 texts and 4 million tokens: the longer the texts, the fewer share a group.
    longer = F.greatest(F.lit(0), F.least(F.lit(12), F.ceil(F.log2(F.length("text.symbols") / 2)) - 10)).cast("int")
    texts = (rows.select("row", "trains", "text.*", longer.alias("longer"))
             .withColumn("group", F.expr("shiftleft(shiftright(row, 12 - longer), 4) + longer")))
    trained = texts.filter("trains")
    model = _initial(lexicon, states)
    for _ in range(rounds if lexicon.tokens else 0):
        model = _round(trained, model, lexicon)

    words = stored(_word_states(trained, vocabulary, model, lexicon), "word_states")
    with brief_shuffles(docs.sparkSession):
        of_class = _class_states(words, states)
    # What the groups of a part are sent leaves the disk before the next part begins.
    parts = [texts.filter(F.expr(f"pmod(shiftright(row, 12), {_PARTS}) = {part}")) for part in range(_PARTS)]
    figures = reduce(DataFrame.union, [stored(_figures(part, words, of_class, model, lexicon), "text_figures") for part in parts])
    unseen = math.log10(lexicon.tokens + lexicon.distinct + 1)
    return (rows.select("row", "kept").join(figures, "row")
            .select(*(["kept.*"] if kept else []), "n_tokens", "n_known",
                    F.lit(lexicon.tokens).cast("long").alias("train_tokens"),
                    (F.col("counts") - F.col("n_tokens") * unseen).alias("base_score"), F.col("likelihood").alias("score")))
