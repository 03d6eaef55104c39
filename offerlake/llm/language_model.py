"""Language model scoring with a causal self-attention network trained on the corpus's subword ids.

Each subword has its own embedding, and a hierarchical softmax gives a normalized distribution over the
full vocabulary. The network is initialized from corpus subword frequencies and then learns the effect of
context. Training runs for one epoch, split into rounds: each task starts from the shared parameters and
trains on its own partition, and Spark averages the results. A word-level unigram model with add-0.1
smoothing is computed as a baseline.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.llm.arrays import (
    binary_array,
    distinct,
    list_array,
    sizes_to_offsets,
    concat_ranges,
    run_sums,
)
from offerlake.llm.attention import (
    WIDTH,
    Network,
    initial_parameters,
    iter_window_batches,
)
from offerlake.llm.subword_tree import SubwordTree, build_huffman_tree
from offerlake.llm.texts import (
    WHITE_SPACE,
    TextBlock,
    WordSpans,
    with_block_columns,
    map_text_blocks,
    to_text_block,
    word_counts,
)
from offerlake.llm.vocabularies import read_vocabulary
from offerlake.scratch import materialize

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SMOOTHING = 0.1
BLOCK_BYTES = 4 << 20

# Each round's share of the training texts, in sixteenths, and its learning rate.
ROUNDS = ((1, 0.2), (3, 0.15), (4, 0.1), (8, 0.07))
BATCH_WINDOWS = 120

# Tasks emit updates as fixed-point integers so the sum does not depend on task completion order.
_FIXED_POINT_SCALE = 1 << 48

# Counts of short words with a relative frequency of at least 1 / MAX_COMMON_WORDS (so at most that many
# words) are sent to every task. Other words are looked up with a join, which is then free of hot keys.
MAX_COMMON_WORDS = 1 << 20
_COMMON_WORD_BYTES = 32

# Chunks never cross a word's leading space, and their length is capped to keep BPE merges fast.
_PRETOKENIZE_PATTERN = r" ?\p{L}{1,32}| ?\p{N}{1,32}| ?[^ \p{L}\p{N}]{1,32}"


class SubwordTokenizer:
    """Tokenizes lowercased words into subword ids using a BPE rank file, with an extra end-of-text id."""

    def __init__(self, rank_file: bytes) -> None:
        self.ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file.splitlines())
        }
        self.end = max(self.ranks.values()) + 1
        self.id_type = np.min_scalar_type(self.end)
        self._encoding = tiktoken.Encoding(
            "subwords",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )
        self._begins_word = np.zeros(self.end, bool)
        self._begins_word[
            [rank for token, rank in self.ranks.items() if token.startswith(b" ")]
        ] = True

    def of_words(self, words: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words, returning the concatenated subword ids and per-word offsets."""
        joined_text = (
            np.insert(words.data, words.offsets[:-1], ord(" "))
            .tobytes()
            .decode(errors="replace")
        )
        ids = self._encoding.encode_to_numpy(joined_text, disallowed_special=()).astype(
            self.id_type
        )
        return ids, np.append(np.flatnonzero(self._begins_word[ids]), len(ids))

    def of_texts(
        self, vocabulary: pa.Array, word_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize texts given as vocabulary indices.

        Returns the concatenated subword ids, with an end-of-text id after each text, and per-text offsets.
        """
        ids, word_offsets = self.of_words(to_text_block(vocabulary))
        sizes = np.diff(word_offsets)[word_ids]
        offsets = sizes_to_offsets(sizes)[offsets]
        stream = np.insert(
            ids[concat_ranges(word_offsets[word_ids], sizes)], offsets[1:], self.end
        )
        return stream, offsets + np.arange(len(offsets))


@lru_cache(maxsize=1)
def _get_cached_tokenizer(rank_file: bytes) -> SubwordTokenizer:
    """Return a cached tokenizer. Spark reuses Python workers across tasks, so each parses the rank file once."""
    return SubwordTokenizer(rank_file)


class TextEncoder:
    """Encodes texts as subword ids and looks up the training set counts of their words."""

    def __init__(
        self,
        rank_file: bytes,
        word_counts: DataFrame,
        n_train_docs: int,
        common_words: int,
    ) -> None:
        totals = word_counts.agg(
            F.sum("occurrences"), F.sum("weight"), F.count_if(F.col("weight") > 0)
        ).first()
        n_words, n_train_words, vocab_size = (total or 0 for total in totals)
        self._rank_file = rank_file
        self._training_texts = n_train_docs
        self._tokens = n_train_words + n_train_docs
        self._kinds = vocab_size + (n_train_docs > 0)
        is_common = (F.col("occurrences") > n_words // common_words) & (
            F.length("word") <= _COMMON_WORD_BYTES
        )
        self._common = word_counts.filter(is_common).select("word", "weight").toArrow()
        self._rare = word_counts.filter(~is_common & (F.col("weight") > 0))
        self.subwords = SubwordTokenizer(rank_file)

    def encode(self, docs: DataFrame, text: str, learn: Column) -> DataFrame:
        """Return a materialized DataFrame of packed token ``ids``, with the other columns of ``docs`` in ``row``."""
        rank_file = self._rank_file
        common_words = self._common["word"].combine_chunks().cast(pa.large_binary())
        # Append a zero count for words missing from the common-word lookup (index -1).
        counts = np.append(self._common["weight"].to_numpy(), 0)
        gains = np.log10(1 + counts / SMOOTHING)

        def encode_blocks(blocks: Iterator[TextBlock]) -> Iterator[dict]:
            tokenizer = _get_cached_tokenizer(rank_file)
            for block in blocks:
                words = WordSpans(block.lower(), WHITE_SPACE)
                vocabulary, word_ids = distinct(words.values)
                ids, offsets = tokenizer.of_texts(vocabulary, word_ids, words.offsets)
                lookup_idx = (
                    pc.index_in(vocabulary, common_words)
                    .fill_null(-1)
                    .to_numpy()[word_ids]
                )
                rare_idx = np.flatnonzero(lookup_idx < 0)
                yield {
                    "ids": binary_array(ids, offsets * ids.itemsize),
                    "n_tokens": words.counts + 1,
                    "common_known": run_sums((counts > 0)[lookup_idx], words.offsets),
                    "common_gain": run_sums(gains[lookup_idx], words.offsets, float),
                    "rare_words": list_array(
                        words.values.take(rare_idx),
                        np.searchsorted(rare_idx, words.offsets),
                    ),
                }

        passthrough_cols = [
            F.col("`" + name.replace("`", "``") + "`")
            for name in docs.columns
            if name != text
        ]
        # Parquet does not support empty structs, so keep a placeholder field named after the text column.
        row = F.struct(F.lit(0).alias(text), *passthrough_cols).alias("row")
        input_df = docs.select(row, learn.alias("learn"), F.col(text).alias("text"))
        schema = "ids binary, n_tokens long, common_known long, common_gain double, rare_words array<binary>"
        encoded_df = with_block_columns(
            input_df, "text", encode_blocks, schema, BLOCK_BYTES
        ).drop("text")
        return materialize(encoded_df.withColumn("id", F.monotonically_increasing_id()))

    def with_baseline(self, scored_df: DataFrame, encoded_df: DataFrame) -> DataFrame:
        """Compute unigram baseline metrics from the partial sums in ``scored_df`` and rare words in ``encoded_df``."""
        by_doc = (
            encoded_df.select("id", F.explode("rare_words").alias("word"))
            .join(self._rare, "word")
            .groupBy("id")
        )
        gains = by_doc.agg(
            F.count("*").alias("known"),
            F.sum(F.log10(1 + F.col("weight") / SMOOTHING)).alias("gain"),
        )
        # A token's log probability is that of an unseen token plus a count-dependent gain.
        unseen_logp = math.log10(
            SMOOTHING / (self._tokens + SMOOTHING * (self._kinds + 1))
        )
        end_gain = math.log10(1 + self._training_texts / SMOOTHING)
        joined_df = scored_df.join(gains, "id", "left").fillna(0, ["known", "gain"])
        return joined_df.select(
            "row",
            "n_tokens",
            (
                F.col("common_known") + F.col("known") + int(self._training_texts > 0)
            ).alias("n_known"),
            F.lit(self._tokens).cast("long").alias("train_tokens"),
            (
                F.col("n_tokens") * unseen_logp
                + F.col("common_gain")
                + F.col("gain")
                + end_gain
            ).alias("base_score"),
            "score",
            "n_subwords",
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with its vocabulary and encoded source corpus."""

    encoder: TextEncoder
    tree: SubwordTree
    parameters: np.ndarray
    corpus: DataFrame

    def score(self, docs: DataFrame | None = None, text: str = "text") -> DataFrame:
        """Return each text's log10 probabilities with the other columns of ``docs`` (default: the model's corpus).

        ``score`` is the network's score over ``n_subwords`` ids, and ``base_score`` is the baseline's over
        ``n_tokens`` whitespace-separated words. Both include one end-of-text token, the only token in a
        null or empty text. ``n_known`` counts the tokens seen in training, and ``train_tokens`` is the
        total number of training tokens.
        """
        encoded_df = (
            self.corpus
            if docs is None
            else self.encoder.encode(docs, text, F.lit(False))
        )
        tree = self.tree
        parameters = self.parameters
        id_type = self.encoder.subwords.id_type

        def score_blocks(blocks: Iterator[TextBlock]) -> Iterator[dict]:
            network = Network(tree, parameters)
            for block in blocks:
                ids, offsets = _unpack_token_ids(block, id_type)
                yield {
                    "score": score_ids(network, ids, offsets),
                    "n_subwords": np.diff(offsets),
                }

        scored_df = with_block_columns(
            encoded_df.drop("rare_words"),
            "ids",
            score_blocks,
            "score double, n_subwords long",
        )
        result_df = self.encoder.with_baseline(scored_df.drop("ids"), encoded_df)
        metrics = [name for name in result_df.columns if name != "row"]
        passthrough_cols = [
            name
            for name in encoded_df.schema["row"].dataType.names[1:]
            if name.lower() not in metrics
        ]
        return result_df.select(
            *(F.col("row")[name].alias(name) for name in passthrough_cols), *metrics
        )


def train_language_model(
    docs: DataFrame,
    learn: Column | None = None,
    text: str = "text",
    rank_path: str | None = None,
    seed: int = 0,
    common_words: int = MAX_COMMON_WORDS,
) -> LanguageModel:
    """Train on the rows where ``learn`` is true (default: all rows). Null is treated as false.

    Texts are not deduplicated, and an empty training set gives a uniform distribution over subwords. The
    baseline is exact. The network is reproducible for a given input partitioning and varies slightly across
    partitionings. All of ``docs`` is encoded once and reused for training and :meth:`LanguageModel.score`.
    """
    rank_file = read_vocabulary(docs.sparkSession, rank_path, RANK_FILE)
    learn = F.lit(True) if learn is None else F.coalesce(learn, F.lit(False))
    words = materialize(word_counts(docs, text, WHITE_SPACE, weight=learn))
    n_train_docs = docs.filter(learn).count()
    encoder = TextEncoder(rank_file, words, n_train_docs, common_words)
    corpus = encoder.encode(docs, text, learn)
    tokenizer = encoder.subwords

    counts = _subword_counts(words, rank_file, tokenizer.end)
    tree = build_huffman_tree(np.append(counts, n_train_docs) + SMOOTHING)
    model = LanguageModel(encoder, tree, initial_parameters(tree, seed), corpus)
    bucket = F.pmod(
        F.xxhash64("id", F.lit(seed)), F.lit(sum(n_buckets for n_buckets, _ in ROUNDS))
    )
    first_bucket = 0
    for n_buckets, learning_rate in ROUNDS:
        round_df = corpus.filter(
            F.col("learn") & bucket.between(first_bucket, first_bucket + n_buckets - 1)
        )
        model = replace(
            model,
            parameters=_train_round(
                model, round_df, learning_rate, counts.sum() + n_train_docs
            ),
        )
        first_bucket += n_buckets
    return model


def score_ids(network: Network, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the log10 probability of each text in a stream of token ids."""
    scores = np.zeros(len(offsets) - 1)
    for windows in iter_window_batches(ids, offsets, BATCH_WINDOWS):
        np.add.at(
            scores, windows.text, network.log10_probabilities(windows).sum(axis=1)
        )
    return scores


class _RowwiseAdaGrad:
    """AdaGrad (Duchi et al., 2011) with a per-row step size, so a batch's cost depends only on the rows it uses."""

    def __init__(self, network: Network, learning_rate: float) -> None:
        self.network, self.tokens = network, 0
        self._rate = learning_rate
        self._squares = np.ones(len(network.parameters), np.float32)

    def learn(self, ids: np.ndarray, offsets: np.ndarray) -> None:
        parameters = self.network.parameters
        for windows in iter_window_batches(
            ids, offsets, BATCH_WINDOWS, np.random.default_rng(len(ids))
        ):
            rows, gradient = self.network.gradient(windows)
            self._squares[rows] = sum_squares = (
                self._squares[rows] + np.einsum("rw,rw->r", gradient, gradient) / WIDTH
            )
            gradient *= (self._rate / np.sqrt(sum_squares))[:, None]
            parameters[rows] = parameters.take(rows, axis=0) - gradient
        self.tokens += len(ids)


def _unpack_token_ids(
    block: TextBlock, id_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    return block.data.view(id_type), block.offsets // id_type.itemsize


def _subword_counts(words: DataFrame, rank_file: bytes, vocab_size: int) -> np.ndarray:
    """Compute training set subword counts from word counts, excluding the end-of-text id."""

    def count_ids(blocks: Iterator[TextBlock]) -> Iterator[dict]:
        tokenizer = _get_cached_tokenizer(rank_file)
        counts = np.zeros(vocab_size)
        for block in blocks:
            ids, offsets = tokenizer.of_words(block)
            counts += np.bincount(
                ids,
                np.repeat(block.columns["weight"].to_numpy(), np.diff(offsets)),
                vocab_size,
            )
        yield {"id": np.flatnonzero(counts), "count": counts[counts > 0]}

    partial_counts = map_text_blocks(
        words.filter("weight > 0"),
        "word",
        count_ids,
        "id long, count long",
        weight=F.col("weight"),
    )
    totals = partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(vocab_size)
    counts[totals["id"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _train_round(
    model: LanguageModel,
    encoded_df: DataFrame,
    learning_rate: float,
    total_tokens: float,
) -> np.ndarray:
    """Run one training round and return the updated parameters.

    Each parameter row is updated by the token-weighted mean delta of the tasks that changed it.
    """
    tree = model.tree
    parameters = model.parameters
    id_type = model.encoder.subwords.id_type
    delta_cols = [f"change_{column}" for column in range(WIDTH)]

    def train_partition(blocks: Iterator[TextBlock]) -> Iterator[dict]:
        optimizer = _RowwiseAdaGrad(Network(tree, parameters.copy()), learning_rate)
        for block in blocks:
            optimizer.learn(*_unpack_token_ids(block, id_type))
        deltas = optimizer.network.parameters - parameters
        if len(rows := np.flatnonzero(deltas.any(axis=1))):
            weight = math.ceil(optimizer.tokens / total_tokens * _FIXED_POINT_SCALE)
            weighted_deltas = np.rint(deltas[rows].T.astype(float) * weight).astype(
                np.int64, order="C"
            )
            yield {"row": rows, "weight": np.full(len(rows), weight)} | dict(
                zip(delta_cols, weighted_deltas)
            )

    schema = ", ".join(f"{name} long" for name in ["row", "weight", *delta_cols])
    by_row = map_text_blocks(
        encoded_df, "ids", train_partition, schema, BLOCK_BYTES
    ).groupBy("row")
    sums = by_row.agg(
        *(F.sum(name).alias(name) for name in ["weight", *delta_cols])
    ).toArrow()
    rows, weights, *delta_sums = (column.to_numpy() for column in sums.columns)
    averaged = parameters.copy()
    averaged[rows] += np.column_stack(delta_sums) / weights[:, None]
    return averaged
