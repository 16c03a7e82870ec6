"""Language-model scores by context-tree weighting over bytes.

A byte is eight binary decisions.  Each decision has a node for every context of
zero to five preceding bytes, with a Krichevsky-Trofimov estimate from the counts
of the training texts.  A node's weight against its longer contexts follows from
how well either would have coded the training texts; the estimates of all depths
are mixed with these weights.

Counts of contexts of two bytes and more stay spread over the cluster and grow
with the corpus.  Those of up to one byte are a fixed table of 65,536 numbers that
every task gets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import shards, text_arrays as ta
from shelfcast.sources.workspace import materialize

DEPTH = 5
SHARD_BYTES = 8 << 20
HALF = np.log(0.5)
END = ta.mix(np.zeros(1, np.uint64) + np.uint64(7))
U = np.uint64


def log_gamma(x: np.ndarray) -> np.ndarray:
    """The logarithm of the gamma function for x > 0, by Stirling's series from x + 8 on."""
    y = x + 8.0
    down = np.log(x * (x + 1) * (x + 2) * (x + 3)) + np.log((x + 4) * (x + 5) * (x + 6) * (x + 7))
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - down


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log-probability that the Krichevsky-Trofimov estimator gives to a sequence with these counts."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every byte and the end of each text: its context and itself as one number, and its text.

    The nearest byte of the context is the highest, so contexts with a common
    suffix are neighbours. Before a text there are zeros.
    """
    lengths = np.diff(offsets)
    text = np.repeat(np.arange(len(lengths)), lengths + 1)
    at = np.arange(len(text)) + DEPTH * (text + 1)
    padded = np.zeros(len(text) + DEPTH * (len(lengths) + 1), U)
    ends = np.cumsum(lengths + 1) - 1
    inside = np.ones(len(text), bool)
    inside[ends] = False
    padded[at[inside]] = data
    gram = padded[at]
    for k in range(1, DEPTH + 1):
        gram |= padded[at - k] << U(8 * (DEPTH + 1 - k))
    return gram, text


def summed(keys: np.ndarray, *numbers: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sums by key, for keys in ascending order."""
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[new], *(np.add.reduceat(x, new) if len(new) else x for x in numbers)


def shallow_estimates(pairs: np.ndarray) -> np.ndarray:
    """Chance of a one for each preceding byte and decision, from counts of byte pairs (256 x 256)."""
    chance = np.full((256, 256), 0.5)
    for bit in range(8):
        split = pairs.reshape(256, 1 << bit, 2, -1).sum(axis=3).astype(float)
        node = slice(1 << bit, 2 << bit)
        zeros, ones = split[:, :, 0], split[:, :, 1]
        plain = (ones.sum(axis=0) + 0.5) / (split.sum(axis=(0, 2)) + 1)
        above = ones * np.log(plain) + zeros * np.log1p(-plain)
        weight = np.exp(above - np.logaddexp(above, log_kt(zeros, ones)))
        chance[:, node] = weight * plain + (1 - weight) * (ones + 0.5) / (zeros + ones + 1)
    return chance


def code_lengths(keys: np.ndarray, counts: np.ndarray, shallow: np.ndarray) -> np.ndarray:
    """log10 of each byte's probability in its context.

    ``keys`` are grams in ascending order, ``counts`` how often training has them.
    All grams that share the two nearest context bytes must be here.
    """
    result = np.zeros(len(keys))
    levels = {}
    trained = counts > 0
    key, count = keys[trained], counts[trained].astype(float)
    for depth in range(DEPTH, 1, -1):
        levels[depth] = key, count
        shorter = (key >> U(16) << U(8)) | (key & U(255))
        order = np.argsort(shorter, kind="stable")
        key, count = summed(shorter[order], count[order])
    symbol = keys & U(255)
    for bit in range(8):
        # Nodes: context, then the bits of the byte so far behind a leading one.
        node = lambda k: (k >> U(8) << U(8)) | (U(1 << bit) + ((k & U(255)) >> U(8 - bit)))
        one = (symbol >> U(7 - bit) & U(1)).astype(bool)
        chance, known, below = np.zeros(len(keys)), np.zeros(len(keys), bool), None
        for depth in range(DEPTH, 1, -1):
            key, count = levels[depth]
            is_one = (key >> U(7 - bit) & U(1)).astype(bool)
            nodes, ones, zeros = summed(node(key), np.where(is_one, count, 0.0), np.where(is_one, 0.0, count))
            own = log_kt(zeros, ones)
            whole = own
            if below is not None:
                children, evidence = below
                parent = np.searchsorted(nodes, (children >> U(16) << U(8)) | (children & U(255)))
                whole = np.logaddexp(HALF + own, HALF + np.bincount(parent, evidence, len(nodes)))
            below = nodes, whole
            if not len(nodes):
                continue
            wanted = node((keys >> U(8 * (DEPTH - depth + 1)) << U(8)) | symbol)
            at = np.minimum(np.searchsorted(nodes, wanted), len(nodes) - 1)
            there = nodes[at] == wanted
            kt = (np.where(one, ones[at], zeros[at]) + 0.5) / (ones[at] + zeros[at] + 1)
            stop = np.where(known, np.exp(np.minimum(HALF + own - whole, 0))[at], 1.0)
            chance = np.where(there, stop * kt + (1 - stop) * chance, chance)
            known |= there
        above = shallow[(keys >> U(8 * DEPTH)).astype(int), (node(symbol) & U(255)).astype(int)]
        if len(nodes):
            evidence = ones[at] * np.log(above) + zeros[at] * np.log1p(-above)
            weight = np.where(known, np.exp(evidence - np.logaddexp(evidence, whole[at])), 1.0)
        else:
            weight = 1.0
        result += np.log10(weight * np.where(one, above, 1 - above) + (1 - weight) * chance)
    return result


def byte_pairs(docs: DataFrame) -> np.ndarray:
    """How often each byte follows each other in the training texts (256 x 256; 0 stands before and after a text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for _, part, at in ta.pieces(*ta.buffers(batch.column("text"))):
                gram, _ = grams(part, at)
                total += np.bincount(((gram >> U(8 * DEPTH) << U(8)) | (gram & U(255))).astype(np.int64), minlength=1 << 16)
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(total[pair])], ["pair", "times"])

    counted = docs.where("train").select("text").mapInArrow(run, "pair long, times long")
    total = np.zeros(1 << 16, np.int64)
    for row in counted.groupBy("pair").agg(F.sum("times").alias("times")).collect():
        total[row.pair] = row.times
    return total.reshape(256, 256)


def score_texts(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Scores for all ``docs`` (doc_id, text) by a model of those with ``train`` set.

    Returns one row for each input row:

    - ``doc_id``, ``train``; ``n_tokens``: words (runs without ASCII white space) and one end.
    - ``n_known``: tokens that training has; ``train_tokens``: its number of tokens.
    - ``base_score``: log10 probability under smoothed word frequencies, A-Z as a-z.
    - ``score``: log10 probability of the bytes of the text and its end under the context tree.
    - ``bits_per_byte``: the code length, null for an empty text.

    Null text is empty.  Without training texts every decision is even.
    """
    docs = docs.select("doc_id", "text", "train")
    shallow = shallow_estimates(byte_pairs(docs))
    dealt, count = shards.deal(docs, "text", shard_bytes)
    buckets = max(shards.LEAST_PARTS, count // 2)

    def tokens(table: pa.Table):
        """By piece: the first text, hashes of all tokens, and the text of each."""
        data, offsets = ta.buffers(table.column("text"))
        for first, part, at in ta.pieces(data, offsets):
            starts, ends, words = ta.word_spans(part, at)
            hashes = ta.word_hashes(part, starts, ends, ta.FOLDED_VALUES)
            texts = len(at) - 1
            yield first, np.append(hashes, np.repeat(END, texts)), np.append(np.repeat(np.arange(texts), np.diff(words)), np.arange(texts))

    def contexts(table: pa.Table):
        for first, part, at in ta.pieces(*ta.buffers(table.column("text"))):
            yield first, *grams(part, at)

    def counted(table: pa.Table, parts) -> tuple[np.ndarray, np.ndarray]:
        """Distinct keys of the shard, with how often its training texts have them."""
        train = table.column("train").to_numpy()
        keys, times = [np.zeros(0, U)], [np.zeros(0, np.int64)]
        for first, key, text in parts:
            for kind in (True, False):
                own = np.unique(key[train[first + text] == kind], return_counts=True)
                keys.append(own[0])
                times.append(own[1] * kind)
        keys, times = np.concatenate(keys), np.concatenate(times)
        order = np.argsort(keys, kind="stable")
        return summed(keys[order], times[order])

    def frequency(keys: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Twice the count of the word, and one more at the first entry of a word that training has."""
        _, first, place = np.unique(keys, return_index=True, return_inverse=True)
        total = np.bincount(place, times).astype(np.int64)
        answer = 2 * total[place]
        answer[first[total > 0]] += 1
        return answer

    def weigh(keys: np.ndarray, times: np.ndarray) -> np.ndarray:
        unique, place = np.unique(keys, return_inverse=True)
        return code_lengths(unique, np.bincount(place, times), shallow)[place]

    words = shards.Topic("words", lambda t, _: counted(t, tokens(t)), frequency, np.int32, np.int64)
    tree = shards.Topic("contexts", lambda t, _: counted(t, contexts(t)), weigh, np.int32, np.float32, shift=8 * (DEPTH - 1))

    def finish(table: pa.Table, answers: pa.Table) -> pa.Table:
        size = len(table)
        n_tokens, n_known = np.zeros(size, np.int64), np.zeros(size, np.int64)
        logs, score = np.zeros(size), np.zeros(size)
        keys, answer = words.hear(table, answers, buckets)
        times, new = answer >> 1, np.zeros(size, np.int64)
        new[0] = (answer & 1).sum()
        for first, key, text in tokens(table):
            found = times[np.searchsorted(keys, key)]
            n_tokens += np.bincount(first + text, minlength=size)
            n_known += np.bincount(first + text, found > 0, minlength=size).astype(np.int64)
            logs += np.bincount(first + text, np.log10(found + 0.1), minlength=size)
        keys, lengths = tree.hear(table, answers, buckets)
        for first, key, text in contexts(table):
            score += np.bincount(first + text, lengths[np.searchsorted(keys, key)], minlength=size)
        n_bytes = np.diff(ta.buffers(table.column("text"))[1])
        columns = [table.column("doc_id"), table.column("train"), n_tokens, n_known, new, n_bytes, logs, score]
        return pa.table(dict(zip(("doc_id", "train", "n_tokens", "n_known", "new_words", "n_bytes", "logs", "score"), columns)))

    answers = shards.ask(dealt, words, buckets).unionByName(shards.ask(dealt, tree, buckets))
    kind = dict(docs.dtypes)["doc_id"]
    scored = materialize(
        shards.conclude(
            dealt, answers, finish,
            f"doc_id {kind}, train boolean, n_tokens long, n_known long, new_words long, n_bytes long, logs double, score double",
        )
    )
    total = scored.agg(F.sum(F.when(F.col("train"), F.col("n_tokens"))).alias("tokens"), F.sum("new_words").alias("words")).first()
    n, v = total.tokens or 0, total.words or 0
    return scored.select(
        "doc_id", "train", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * float(np.log10(n + 0.1 * (v + 1)))).alias("base_score"),
        "score",
        F.when(F.col("n_bytes") > 0, -F.col("score") / float(np.log10(2)) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; the tenth whose id has a checksum divisible by ten is held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    scored = score_texts(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", (~held_out).alias("train")))
    return scored.withColumn("held_out", ~F.col("train")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"
    )
