"""The six model families, their hyperparameters and their text preprocessing stages."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.ml.feature import HashingTF, StopWordsRemover, Tokenizer

from offerlake.operators.labels import SEED
from offerlake.operators.terms import HASH_BUCKETS, VOCABULARY_SIZE

FOREST = "random_forest"
BOOSTED_TREES = "boosted_trees"
DECISION_TREE = "decision_tree"
ELASTIC_NET = "elastic_net"
LASSO = "lasso"
ISOTONIC = "isotonic"
FAMILIES = (FOREST, BOOSTED_TREES, DECISION_TREE, ELASTIC_NET, LASSO, ISOTONIC)
TREE_FAMILIES = (FOREST, BOOSTED_TREES, DECISION_TREE)

MAX_TREE_DEPTH = 30


@dataclass(frozen=True)
class ModelSettings:
    """Model family and hyperparameters.

    The random forest uses TF-IDF weights of all tokens, hashed into ``buckets``. The other families use the
    counts of the ``vocabulary_size`` most frequent terms, excluding ``stop_words`` (by default Spark's
    English list). There is no minimum term frequency, and a leaf may contain a single training pair.
    """

    family: str = FOREST
    stop_words: tuple[str, ...] | None = None
    trees: int = 20
    depth: int = 5
    step: float = 0.1
    penalty: float = 0.1
    buckets: int = HASH_BUCKETS
    vocabulary_size: int = VOCABULARY_SIZE
    feature_index: int = 0
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.family not in FAMILIES:
            raise ValueError(
                f"unknown model family {self.family!r}; choose from {', '.join(FAMILIES)}"
            )
        if (
            self.trees < 1
            or not 0 <= self.depth <= MAX_TREE_DEPTH
            or not 0 < self.step <= 1
        ):
            raise ValueError(
                f"a model needs a tree or more, a depth of 0 to {MAX_TREE_DEPTH} and a step in (0, 1]"
            )


def build_tokenizer() -> Tokenizer:
    """Build a tokenizer that splits ``description`` into ``words``."""
    return Tokenizer(inputCol="description", outputCol="words")


def build_hashing_stages(num_buckets: int = HASH_BUCKETS) -> list[Transformer]:
    """Build stages that tokenize ``description`` and hash ``words`` into ``hashed_counts``. They need no fitting."""
    return [
        build_tokenizer(),
        HashingTF(inputCol="words", outputCol="hashed_counts", numFeatures=num_buckets),
    ]


def build_filtering_stages(settings: ModelSettings) -> list[Transformer]:
    """Build stages that tokenize ``description`` into ``words`` and remove stop words to produce ``filtered_words``."""
    remover = StopWordsRemover(
        inputCol="words", outputCol="filtered_words", caseSensitive=True
    )
    if settings.stop_words is not None:
        remover.setStopWords(sorted({word.lower() for word in settings.stop_words}))
    return [build_tokenizer(), remover]
