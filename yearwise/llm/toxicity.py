"""Multi-label toxicity scoring with a classifier chain (Read et al., 2009).

Each category has a logistic model over a text's informative terms and the probabilities of the
preceding categories. Training uses out-of-fold probabilities, so later models weight them
according to how well they generalize to unseen text.
"""

import functools
import itertools
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_min,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    desc,
    exp,
    explode,
    explode_outer,
    lit,
    log,
    lower,
    nvl,
    pmod,
    regexp_extract_all,
    size,
    str_to_map,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from yearwise.llm.corpus import stratified_sample
from yearwise.llm.logistic import SparseFeatures, fit_logistic, sigmoid
from yearwise.sources.scratch import materialize

# A term is a word, a run of symbols, or the stem of a longer word, which also covers its unseen forms.
WORD_OR_SYMBOLS = r"([a-z0-9\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+)"
STEM = r"([a-z\p{L}]{5})[a-z\p{L}]+"

_SHORT_TEXT_TERMS = 1000
_SHINGLE_TERMS = 5
_UNLABELLED = -1
_SURE_LOG_ODDS = 10.0


@dataclass(frozen=True)
class CategoryModel:
    """A logistic model with term weights in ``terms`` and numeric column weights in ``inputs``."""

    terms: Mapping[str, float]
    inputs: Mapping[str, float]
    intercept: float

    def probability(self) -> Column:
        """Return the predicted probability. Requires the ``_terms`` column added by ``_with_terms``."""
        margin = sum(
            (col(name) * weight for name, weight in self.inputs.items()),
            lit(self.intercept),
        )
        if self.terms:
            pairs = " ".join(
                f"{term}\t{weight!r}" for term, weight in self.terms.items()
            )
            weights = str_to_map(lit(pairs), lit(" "), lit("\t")).cast(
                "map<string, double>"
            )
            margin += _term_frequency_scale() * aggregate(
                _filter_terms(self.terms),
                lit(0.0),
                lambda acc, term: acc + weights[term],
            )
        return 1 / (1 + exp(-margin))


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a classifier chain.

    Training samples at most ``max_examples`` documents per label combination and collects counts
    for at most ``max_terms`` terms. Each model uses the terms that raise the odds of its category
    by more than a factor of ``min_lift``, with a likelihood-ratio statistic of at least
    ``min_evidence`` (p = 0.001 by default). ``penalty`` is the L2 penalty on the summed log loss.
    """

    max_examples: int = 5000
    max_terms: int = 2000
    min_lift: float = 3.0
    min_evidence: float = 10.83
    folds: int = 3
    penalty: float = 0.05
    iterations: int = 30
    seed: int = 42


ClassifierChain = Mapping[str, CategoryModel]


def _with_terms(docs: DataFrame) -> DataFrame:
    text = lower(coalesce("text", lit("")))
    terms = concat(
        *[regexp_extract_all(text, lit(pattern)) for pattern in (WORD_OR_SYMBOLS, STEM)]
    )
    # A generator keeps the optimizer from re-tokenizing the text wherever the terms are used.
    return docs.withColumn("_terms", explode(array(terms)))


def _term_frequency_scale() -> Column:
    """Return the weight per occurrence, so features reflect counts in short texts and density in long ones."""
    return _SHORT_TEXT_TERMS / (size("_terms") + _SHORT_TEXT_TERMS)


def _filter_terms(terms: Iterable[str]) -> Column:
    return F.filter("_terms", lambda term: term.isin(list(terms)))


def _deduplicate_examples(examples: DataFrame, label_cols: Sequence[str]) -> DataFrame:
    """Deduplicate examples by labels and minimum shingle hash (``least``), which also determines the fold.

    Duplicates would make every term of one text look significant and would leak across folds.
    """
    shingle_hashes = transform(
        "_terms", lambda _, i: xxhash64(F.slice("_terms", i + 1, _SHINGLE_TERMS))
    )
    row_number = F.row_number().over(
        Window.partitionBy("least", *label_cols).orderBy("doc_id")
    )
    return (
        examples.withColumn("least", nvl(array_min(shingle_hashes), lit(0)))
        .withColumn("turn", row_number)
        .where("turn = 1")
        .select("_terms", "least", *label_cols)
    )


def _select_informative_terms(
    examples: DataFrame, label_cols: Sequence[str], config: TrainingConfig
) -> tuple[list[str], np.ndarray]:
    """Return the vocabulary and a feature selection mask indexed by category, held-out fold and term.

    An extra final fold is empty, so its selection uses all examples.
    """
    fold = pmod("least", config.folds)
    folds = range(config.folds + 1)
    labels = [
        when((col(name) != _UNLABELLED) & (fold != held_out), col(name))
        for name in label_cols
        for held_out in folds
    ]

    def g_statistic(label: Column, base_rate: float | None) -> Column:
        doc_count = count(label)
        positives = F.sum(label)
        base_rate = base_rate or 0.0
        outcomes = [
            (positives, doc_count * base_rate),
            (doc_count - positives, doc_count * (1 - base_rate)),
        ]
        statistic = 2 * sum(
            zeroifnull(observed * log(try_divide(observed, expected)))
            for observed, expected in outcomes
        )
        return when(
            positives * (1 - base_rate)
            > config.min_lift * base_rate * (doc_count - positives),
            statistic,
        ).otherwise(0.0)

    top_terms = (
        examples.withColumn("term", explode(array_distinct("_terms")))
        .groupBy("term")
        .agg(
            array(
                *map(g_statistic, labels, examples.agg(*map(avg, labels)).first())
            ).alias("evidence")
        )
        .where(array_max("evidence") >= config.min_evidence)
        .orderBy(desc(array_max("evidence")), "term")
        .head(config.max_terms)
    )
    term_masks = np.array([row.evidence for row in top_terms]).T >= config.min_evidence
    return [row.term for row in top_terms], term_masks.reshape(
        len(label_cols), len(folds), len(top_terms)
    )


def _build_term_matrix(
    examples: DataFrame, keys: Sequence[str], vocabulary: Sequence[str]
) -> tuple[np.ndarray, SparseFeatures]:
    """Return the integer ``keys`` that identify the examples, one array per key, and their scaled term counts."""
    term_frequencies = (
        examples.select(
            *keys,
            _term_frequency_scale().alias("scale"),
            explode_outer(_filter_terms(vocabulary)).alias("term"),
        )
        .groupBy(*keys, "term")
        .agg(F.sum("scale").alias("rate"))
        .toArrow()
        .sort_by([(name, "ascending") for name in (*keys, "term")])
    )
    unique_keys, row_indices = np.unique(
        [term_frequencies[key].to_numpy() for key in keys], axis=1, return_inverse=True
    )
    col_indices = pc.index_in(
        term_frequencies["term"], pa.array(vocabulary, pa.string())
    )
    entries = pa.table(
        {"row": row_indices, "column": col_indices, "rate": term_frequencies["rate"]}
    ).drop_null()
    return unique_keys, SparseFeatures(
        *[column.to_numpy() for column in entries.columns],
        unique_keys.shape[1],
        len(vocabulary),
    )


def _fit_link(
    terms: Sequence[str],
    term_matrix: SparseFeatures,
    inputs: Mapping[str, np.ndarray],
    labels: np.ndarray,
    config: TrainingConfig,
) -> tuple[CategoryModel, np.ndarray]:
    """Fit one model on the labelled examples and return it with its probabilities for all examples.

    The minority class is upweighted, but the majority class is still predicted absent any signal.
    """
    positives = np.sum(labels == 1)
    negatives = np.sum(labels == 0)
    if not (positives and negatives):
        intercept = _SURE_LOG_ODDS if positives else -_SURE_LOG_ODDS
        return CategoryModel({}, {}, intercept), sigmoid(
            np.full(len(labels), intercept)
        )
    features = functools.reduce(SparseFeatures.beside, inputs.values(), term_matrix)
    sample_weights = (labels == 0) + (labels == 1) * np.sqrt(negatives / positives)
    coefficients, intercept = fit_logistic(
        features, labels, sample_weights, config.penalty, config.iterations
    )
    model = CategoryModel(
        dict(zip(terms, coefficients.tolist())),
        dict(zip(inputs, coefficients[len(terms) :].tolist())),
        intercept,
    )
    return model, sigmoid(features.margins(coefficients) + intercept)


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig = TrainingConfig(),
) -> ClassifierChain:
    """Fit one model per category, in order. ``labels`` has ``doc_id`` and a 0/1 column per category.

    A null label excludes the document from that category's model only. Conflicting labels for an
    id resolve to 1, and labels with no matching document are ignored. A category with only one
    class always predicts that class, and one without examples predicts 0.
    """
    label_cols = [f"_label_{i}" for i in range(len(categories))]
    label_aggs = [
        F.max(col(name).cast("boolean").cast("int")).alias(alias)
        for name, alias in zip(categories, label_cols)
    ]
    labels = (
        labels.groupBy("doc_id")
        .agg(*label_aggs)
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = stratified_sample(
        labels.dropna("all", subset=label_cols),
        label_cols,
        config.max_examples,
        config.seed,
    )
    sample = _with_terms(
        docs.select("doc_id", "text").join(
            broadcast(sampled_labels.fillna(_UNLABELLED)), "doc_id"
        )
    )
    examples = materialize(_deduplicate_examples(sample, label_cols))
    vocabulary, term_masks = _select_informative_terms(examples, label_cols, config)
    (min_hashes, *label_values), term_matrix = _build_term_matrix(
        examples, ["least", *label_cols], vocabulary
    )

    chain, inputs = {}, {}
    for index, category in enumerate(categories):
        out_of_fold = np.zeros(term_matrix.examples)
        # The last fit holds nothing out, and is the model kept in the chain.
        for fold, term_mask in enumerate(term_masks[index]):
            held_out = min_hashes % config.folds == fold
            terms = list(itertools.compress(vocabulary, term_mask))
            train_labels = np.where(held_out, _UNLABELLED, label_values[index])
            chain[category], probabilities = _fit_link(
                terms, term_matrix.only(term_mask), inputs, train_labels, config
            )
            out_of_fold[held_out] = probabilities[held_out]
        inputs[f"_probability_{index}"] = out_of_fold
    return chain


def score_categories(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Add ``<category>_probability`` for each model. Only ``text`` is read, and null is scored as empty text."""
    scored_df, output_cols = _with_terms(docs), {}
    for index, (category, model) in enumerate(chain.items()):
        scored_df = scored_df.withColumn(f"_probability_{index}", model.probability())
        output_cols[f"{category}_probability"] = f"_probability_{index}"
    output_df = scored_df.withColumns(
        {name: col(column) for name, column in output_cols.items()}
    )
    return output_df.drop("_terms", *output_cols.values())
