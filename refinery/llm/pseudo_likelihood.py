"""Score documents by masked pseudo-likelihood: the sum of token log-probabilities given left and right context.

See Salazar et al., "Masked Language Model Scoring" (2020). A token's probability is the probability of its class,
from the window network, times its probability within that class given its two neighbours, from exact counts. This
allows an unbounded vocabulary: half of the classes each hold one of the most frequent tokens, and all other tokens
are hashed into the remaining classes by suffix.

A token is a run of ASCII punctuation, or a run of any other visible characters, with ASCII letters lowercased.
"""

from __future__ import annotations

import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    crc32,
    desc,
    exp,
    expr,
    inline,
    lit,
    log,
    map_from_entries,
    monotonically_increasing_id,
    octet_length,
    pmod,
    right,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from refinery.llm.batches import (
    Columns,
    annotate,
    sizes_to_offsets,
    get_bytes_and_offsets,
    from_bytes,
    map_batches,
    segment_sums,
    split_batches,
    sanitize_text,
)
from refinery.llm.window_network import (
    PADDING_ID,
    Batch,
    NetworkShape,
    TokenStream,
    WindowNetwork,
)
from refinery.session import materialize

SUFFIX_LENGTH = 2
# Each pass hashes the texts into 16 buckets and trains on these bucket ranges in turn, averaging task weights after
# each. Early ranges are small so that hidden units align across tasks before longer periods of independent training.
TRAINING_SPANS = (0, 1, 4, 16)
COUNT_BUFFER_BYTES = 16 * 2**20
COUNTS_PER_BATCH = 2**17
WEIGHT_BLOCKS = 64

# A rare token occurrence, its two context ids, and the weight of each discounted count relative to the corpus count.
_RARE_TOKEN_FIELDS = {
    "token": "string",
    "before": "int",
    "after": "int",
    "before_worth": "float",
    "after_worth": "float",
}

_BLANK, _MARK, _LETTER = range(3)
_BYTE_CLASSES = np.full(256, _LETTER, np.uint8)
_BYTE_CLASSES[: ord(" ") + 1] = _BLANK
_BYTE_CLASSES[list(string.punctuation.encode())] = _MARK


@dataclass(frozen=True)
class Lexicon:
    """The common tokens and their counts, by descending frequency, plus the corpus token count of each class."""

    shape: NetworkShape
    tokens: pa.Array
    counts: np.ndarray
    endings: np.ndarray
    class_counts: np.ndarray

    def ranks_of(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's frequency rank, or -1 if it is not in the lexicon."""
        return (
            pc.index_in(tokens, self.tokens).fill_null(-1).to_numpy().astype(np.int64)
        )

    def look_up(
        self, tokens: pa.Array, ranks: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's network input id, class and count. The count is 0 for tokens not in the lexicon."""
        ranks = self.ranks_of(tokens) if ranks is None else ranks
        is_rare = ranks < 0
        suffix_hashes = np.append(self.endings, 0)[ranks]
        suffixes = pc.utf8_slice_codeunits(
            tokens.filter(is_rare), -SUFFIX_LENGTH
        ).dictionary_encode()
        hashes = np.array(
            [zlib.crc32(suffix.encode()) for suffix in suffixes.dictionary.to_pylist()],
            np.int64,
        )
        suffix_hashes[is_rare] = hashes[suffixes.indices.to_numpy()]

        def assign_ids(n_ids: int) -> np.ndarray:
            n_reserved = n_ids // 2
            return np.where(
                is_rare | (ranks >= n_reserved),
                n_reserved + suffix_hashes % (n_ids - n_reserved),
                ranks,
            )

        inputs = PADDING_ID + 1 + assign_ids(self.shape.n_inputs - 1)
        return (
            inputs,
            assign_ids(self.shape.n_classes),
            np.append(self.counts, 0)[ranks],
        )


class _SparseArray:
    """A sparse array stored as an occupancy bitmap and the non-zero values."""

    def __init__(self, size: int, entries: pa.Table):
        chunks = [
            (batch["cell"].to_numpy(), batch["value"].to_numpy())
            for batch in entries.to_batches()
        ]
        self._bits = np.zeros(size // 32 + 1, np.int64)
        for indices, _ in chunks:
            np.add.at(self._bits, indices >> 5, 1 << (indices & 31))
        self._firsts = sizes_to_offsets(np.bitwise_count(self._bits))
        self._values = np.zeros(len(entries) + 1, np.float32)
        for indices, values in chunks:
            self._values[self._places(indices)] = values

    def take(self, indices: np.ndarray) -> np.ndarray:
        return self._values.take(self._places(indices))

    def _places(self, indices: np.ndarray) -> np.ndarray:
        bits = self._bits.take(indices >> 5)
        mask = 1 << (indices & 31)
        return np.where(
            bits & mask,
            self._firsts.take(indices >> 5) + np.bitwise_count(bits & (mask - 1)),
            -1,
        )


@dataclass(frozen=True)
class ContextCounts:
    """Counts for within-class token probabilities by context. A context is a side and the neighbour's class there.

    Uses absolute discounting (Ney et al., 1994). A token's count in each context is discounted by one so that no
    occurrence predicts itself. The mass removed from a class, plus one, is the backoff mass (`spare`), which is
    distributed in proportion to corpus counts. The left and right probabilities are averaged.

    `totals` and `spare` are indexed by context and class. `surpluses` holds the discounted counts: an empty first row
    for rare tokens, then one row of contexts per common token.
    """

    totals: np.ndarray
    spare: np.ndarray
    surpluses: _SparseArray


@dataclass(frozen=True)
class MaskedLanguageModel:
    """Network weights, the broadcast `Lexicon` and `ContextCounts`, and counts of rare tokens seen more than once."""

    weights: np.ndarray
    lexicon: Broadcast
    context_counts: Broadcast
    rare_counts: DataFrame

    def score(
        self, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `log_likelihood` (summed, in nats) and `perplexity` for every row of `docs`.

        Every token is scored. Texts are not shuffled; only their rare tokens are, to join them with their counts.
        Tokens absent from the training corpus are treated as seen once.

        A null, empty or blank text has no tokens, a log-likelihood of 0 and a null perplexity. Rows with null or
        duplicate ids are scored independently. Other columns are ignored, and empty input returns an empty DataFrame.
        """
        weights = self.weights
        lexicon_bc = self.lexicon
        context_counts_bc = self.context_counts

        def make_scorer() -> Callable[[pa.Array], Columns]:
            lexicon = lexicon_bc.value
            stats = context_counts_bc.value
            network = WindowNetwork(lexicon.shape, weights)

            def score_batch(texts: pa.Array) -> Columns:
                tokens, offsets = split_tokens(texts)
                ranks = lexicon.ranks_of(tokens)
                inputs, classes, counts = lexicon.look_up(tokens, ranks)
                contexts = _context_ids(classes, offsets, lexicon.shape)
                indices = contexts * lexicon.shape.n_classes + classes
                scale = 0.5 / stats.totals.take(indices)
                backoff_weights = (scale * stats.spare.take(indices)).sum(
                    axis=0
                ) / lexicon.class_counts[classes]
                context_probs = (
                    scale
                    * stats.surpluses.take((ranks + 1) * len(stats.totals) + contexts)
                ).sum(axis=0)
                log_probs = np.log(
                    context_probs + backoff_weights * np.maximum(counts, 1)
                )
                log_probs += network.log_probabilities(
                    TokenStream(inputs, classes, offsets, lexicon.shape.radius)
                )
                is_rare = counts == 0
                ratios = scale[:, is_rare] / backoff_weights[is_rare]
                rare = pa.StructArray.from_arrays(
                    [tokens.filter(is_rare), *contexts[:, is_rare], *ratios],
                    list(_RARE_TOKEN_FIELDS),
                )
                rare = pa.ListArray.from_arrays(
                    sizes_to_offsets(is_rare)[offsets].astype(np.int32), rare
                )
                return np.diff(offsets), segment_sums(log_probs, offsets), rare

            return score_batch

        texts = docs.select(
            col(id_col).alias("doc_id"), sanitize_text(text_col).alias("text")
        )
        rare_type = (
            f"array<struct<{', '.join(map(' '.join, _RARE_TOKEN_FIELDS.items()))}>>"
        )
        scored = annotate(
            texts,
            col("text"),
            f"n_tokens long, as_if_once double, rare {rare_type}",
            make_scorer,
        )
        scored = materialize(
            scored.drop("text").withColumn("row", monotonically_increasing_id())
        )
        context_term = sum(
            expr(f"{side}_worth * zeroifnull(surpluses[{side}])")
            for side in ("before", "after")
        )
        corrections = (
            scored.select("row", inline("rare"))
            .join(self.rare_counts, "token")
            .groupBy("row")
            .agg(F.sum(log(col("n") + context_term)).alias("correction"))
        )
        log_likelihood = col("as_if_once") + zeroifnull("correction")
        perplexity = exp(try_divide(-log_likelihood, "n_tokens"))
        return scored.join(corrections, "row", "left").select(
            "doc_id",
            "n_tokens",
            log_likelihood.alias("log_likelihood"),
            perplexity.alias("perplexity"),
        )


def fit_masked_model(
    docs: DataFrame,
    *,
    shape: NetworkShape = NetworkShape(),
    passes: int = 1,
    learning_rate: float = 0.01,
    lexicon_bytes: int = 4 * 2**20,
    seed: int = 0,
    text_col: str = "text",
) -> MaskedLanguageModel:
    """Compute unigram and context counts for `docs`, and train the network on every token for `passes` epochs.

    Each task trains on its own partition, and the weights are then averaged (McDonald et al., "Distributed Training
    Strategies for the Structured Perceptron", 2010). Training is deterministic for a given input and partitioning.
    The most frequent tokens, up to `lexicon_bytes`, are broadcast, which keeps hot keys out of the rare-token join.
    Duplicate rows are counted each time. If the corpus has no tokens, every class is equally likely.
    """
    texts = docs.select(sanitize_text(text_col).alias("text"))
    counts = (
        map_batches(texts, "token string, n long", _count_tokens)
        .groupBy("token")
        .agg(F.sum("n").alias("n"))
    )
    counts = materialize(counts)
    lexicon = _build_lexicon(counts, shape, lexicon_bytes)
    lexicon_bc = docs.sparkSession.sparkContext.broadcast(lexicon)

    weights = WindowNetwork.untrained(shape, lexicon.class_counts, seed).weights
    bucket = pmod(xxhash64("text"), lit(TRAINING_SPANS[-1]))
    for step, (start, end) in enumerate(list(pairwise(TRAINING_SPANS)) * passes):
        lr = learning_rate / (1 + step / passes)
        weights = _train_and_average(
            texts.filter(bucket.isin(*range(start, end))),
            lexicon_bc,
            weights,
            lr,
            seed + step,
        )

    is_rare = col("n") < int(lexicon.counts[-1]) if len(lexicon.counts) else lit(True)
    context_counts, rare_context_counts = _count_contexts(texts, lexicon_bc)
    rare_counts = counts.filter(is_rare & (col("n") > 1)).join(
        rare_context_counts, "token", "left"
    )
    return MaskedLanguageModel(
        weights,
        lexicon_bc,
        docs.sparkSession.sparkContext.broadcast(context_counts),
        rare_counts,
    )


def split_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize `texts`, returning a flat token array and each text's offsets into it."""
    data, text_offsets = get_bytes_and_offsets(pc.ascii_lower(texts))
    byte_classes = _BYTE_CLASSES.take(data)
    is_visible = byte_classes != _BLANK
    is_start = np.ones(len(data) + 1, bool)
    is_start[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_start[text_offsets] = True
    run_offsets = np.flatnonzero(is_start)
    is_token = is_visible[run_offsets[:-1]]
    tokens = from_bytes(
        data.compress(is_visible),
        sizes_to_offsets(np.diff(run_offsets)[is_token]),
        pa.string(),
    )
    return tokens, np.searchsorted(run_offsets[:-1][is_token], text_offsets)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield a task's partial token counts, flushing whenever its distinct tokens exceed `COUNT_BUFFER_BYTES`."""
    distinct = pa.array([], pa.string())
    counts = np.zeros(0, np.int64)
    for batch in split_batches(batches, "text", COUNT_BUFFER_BYTES // 2):
        encoded = pa.concat_arrays(
            [distinct, split_tokens(batch["text"])[0]]
        ).dictionary_encode()
        new_counts = np.bincount(
            encoded.indices[len(distinct) :].to_numpy(),
            minlength=len(encoded.dictionary),
        )
        new_counts[: len(counts)] += counts
        distinct, counts = encoded.dictionary, new_counts
        if distinct.nbytes > COUNT_BUFFER_BYTES:
            yield distinct, counts
            distinct, counts = distinct[:0], counts[:0]
    yield distinct, counts


def _build_lexicon(
    counts: DataFrame, shape: NetworkShape, lexicon_bytes: int
) -> Lexicon:
    """Build the lexicon using the lowest count threshold at which all qualifying tokens fit in `lexicon_bytes`."""
    # N tokens have fewer than sqrt(2 N) distinct counts, so this unpartitioned window is small.
    sizes = counts.groupBy("n").agg(F.sum(octet_length("token") + 16).alias("size"))
    cumulative_sizes = sizes.select(
        "n", F.sum("size").over(Window.orderBy(desc("n"))).alias("total")
    )
    min_count = (
        cumulative_sizes.filter(col("total") <= lexicon_bytes)
        .agg(F.min("n"))
        .first()[0]
    )

    counts = counts.withColumn("ending", crc32(right("token", lit(SUFFIX_LENGTH))))
    common = (
        counts.filter(col("n") >= min_count)
        .toArrow()
        .sort_by([("n", "descending"), ("token", "ascending")])
    )
    common_counts = common["n"].to_numpy()
    suffix_hashes = common["ending"].to_numpy()

    # Start each class count at one to reserve probability for an unseen token.
    class_counts = np.ones(shape.n_classes)
    n_reserved = shape.n_classes // 2
    n_buckets = shape.n_classes - n_reserved
    for bucket, total in counts.groupBy(col("ending") % n_buckets).sum("n").collect():
        class_counts[n_reserved + bucket] += total
    for rank, (count, suffix_hash) in enumerate(
        zip(common_counts[:n_reserved], suffix_hashes)
    ):
        class_counts[rank] += count
        class_counts[n_reserved + suffix_hash % n_buckets] -= count
    return Lexicon(
        shape,
        common["token"].combine_chunks().cast(pa.string()),
        common_counts,
        suffix_hashes,
        class_counts,
    )


def _context_ids(
    classes: np.ndarray, offsets: np.ndarray, shape: NetworkShape
) -> np.ndarray:
    """Return each token's left and right context ids as two rows. Text boundaries count as an extra class."""
    contexts = np.stack([np.roll(classes, 1), np.roll(classes, -1)])
    has_tokens = np.diff(offsets) > 0
    contexts[0, offsets[:-1][has_tokens]] = contexts[1, offsets[1:][has_tokens] - 1] = (
        shape.n_classes
    )
    contexts[1] += shape.n_classes + 1
    return contexts


def _count_contexts(
    texts: DataFrame, lexicon_bc: Broadcast
) -> tuple[ContextCounts, DataFrame]:
    """Count all tokens by context. Rare-token counts are returned as a DataFrame of `token` and `surpluses`."""
    shape = lexicon_bc.value.shape
    n_contexts = 2 * (shape.n_classes + 1)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        lexicon = lexicon_bc.value
        common_counts = np.zeros(len(lexicon.tokens) * n_contexts, np.uint32)
        for batch in split_batches(batches, "text"):
            tokens, offsets = split_tokens(batch["text"])
            ranks = lexicon.ranks_of(tokens)
            classes = lexicon.look_up(tokens, ranks)[1]
            is_rare = ranks < 0
            rare = tokens.filter(is_rare)
            for contexts in _context_ids(classes, offsets, shape):
                np.add.at(
                    common_counts,
                    (ranks * n_contexts + contexts)[~is_rare],
                    np.uint32(1),
                )
                yield ranks[is_rare], rare, classes[is_rare], contexts[
                    is_rare
                ], np.ones(len(rare), np.int64)
        classes = lexicon.look_up(lexicon.tokens)[1]
        nonzero = np.flatnonzero(common_counts)
        for indices in np.array_split(nonzero, len(nonzero) // COUNTS_PER_BATCH + 1):
            ranks, contexts = np.divmod(indices, n_contexts)
            yield ranks, pa.nulls(len(indices), pa.string()), classes[
                ranks
            ], contexts, common_counts[indices]

    keys = ("rank", "token", "class", "context")
    # Keys rarely repeat within a task, so map-side aggregation would only cost memory.
    counts = map_batches(
        texts, "rank int, token string, class int, context int, n long", count_partition
    ).repartition(*keys[:2])
    counts = materialize(counts.groupBy(*keys).agg(F.sum("n").alias("n")))
    totals, backoff_mass = np.ones((2, n_contexts, shape.n_classes))
    for context, class_id, total, n_types in (
        counts.groupBy("context", "class").agg(F.sum("n"), F.count("*")).collect()
    ):
        totals[context, class_id] += total
        backoff_mass[context, class_id] += n_types

    repeated = counts.filter("n > 1").withColumn("surplus", expr("float(n - 1)"))
    common = repeated.filter("rank >= 0").selectExpr(
        f"(rank + 1L) * {n_contexts} + context AS cell", "surplus AS value"
    )
    by_context = map_from_entries(collect_list(struct("context", "surplus"))).alias(
        "surpluses"
    )
    rare = repeated.filter("rank < 0").groupBy("token").agg(by_context)
    discounted_counts = _SparseArray(
        (len(lexicon_bc.value.tokens) + 1) * n_contexts, common.toArrow()
    )
    return ContextCounts(totals, backoff_mass, discounted_counts), rare


def _train_and_average(
    texts: DataFrame, lexicon_bc: Broadcast, weights: np.ndarray, lr: float, seed: int
) -> np.ndarray:
    """Train from `weights` in every task, then average the results weighted by each task's token count.

    Weights are summed in blocks, each by a single task, so the driver collects one copy however many tasks trained.
    """

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        network = WindowNetwork(lexicon_bc.value.shape, weights)
        rng = np.random.default_rng(seed)
        token_counts = []

        def iter_minibatches() -> Iterator[Batch]:
            for batch in split_batches(batches, "text"):
                tokens, offsets = split_tokens(batch["text"])
                inputs, classes, _ = lexicon_bc.value.look_up(tokens)
                token_counts.append(len(tokens))
                yield from TokenStream(
                    inputs, classes, offsets, network.shape.radius
                ).batches(rng)

        network.train(iter_minibatches(), lr)
        if sum(token_counts):
            yield np.arange(WEIGHT_BLOCKS), np.array_split(
                sum(token_counts) * np.append(network.weights, 1.0), WEIGHT_BLOCKS
            )

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = defaultdict(float)
        for batch in batches:
            for block, values in zip(batch["block"].to_pylist(), batch["sums"]):
                totals[block] += values.values.to_numpy()
        yield list(totals), list(totals.values())

    schema = "block long, sums array<double>"
    blocks = map_batches(
        map_batches(texts, schema, train_partition).repartition("block"),
        schema,
        sum_blocks,
    ).toArrow()
    if not len(blocks):
        return weights
    sums = blocks.sort_by("block")["sums"].combine_chunks().flatten().to_numpy()
    return (sums[:-1] / sums[-1]).astype(np.float32)
