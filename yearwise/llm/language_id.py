"""Nearest-centroid language identification using multiple TF-IDF centroids per language."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, when

from yearwise.llm.batches import Batches, run_starts
from yearwise.llm.corpus import stratified_sample, text_bytes

UNDETERMINED = "und"
FEATURE_BITS = 15
# Limits the size of the model, which is collected and broadcast (0.5 MB per language by default).
MAX_LANGUAGES = 400

_NUM_FEATURES = 1 << FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
_KMEANS_ITERATIONS = 10


@dataclass(frozen=True)
class LanguageCentroids:
    """Trained model with a ``centroids`` column and a maximum cosine distance per ``languages`` entry."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: Sequence[str]
    radii: np.ndarray


def _ngram_counts(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed character n-grams and counts, after lowercasing and collapsing non-letters to one space."""
    code_points = np.frombuffer(
        f" {data.decode(errors='replace').lower()} ".encode("utf-32-le"), "<u4"
    )
    is_letter = (code_points >= ord("a")) & (code_points <= ord("z"))
    non_ascii = (code_points > 0x7F).nonzero()[0]
    is_letter[non_ascii] = np.strings.isalpha(code_points[non_ascii].view("<U1"))
    if not is_letter.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    chars = np.where(is_letter, code_points, np.uint32(ord(" ")))[
        np.concatenate([[True], is_letter[1:] | is_letter[:-1]])
    ]
    ngram_hashes = [chars * np.uint32(0x9E3779B1)]
    for length in range(1, _MAX_NGRAM_LENGTH):
        ngram_hashes.append(
            (ngram_hashes[-1][:-1] + chars[length:]) * np.uint32(0x85EBCA6B)
        )
    features = (np.concatenate(ngram_hashes) >> (32 - FEATURE_BITS)).astype(np.uint16)
    features.sort(kind="stable")
    starts = run_starts(features)
    return features[starts].astype(np.int64), np.diff(starts, append=len(features))


def _tfidf_vector(data: bytes, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    features, counts = _ngram_counts(data)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return features, weights / np.linalg.norm(weights)


def _compute_idf(texts: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Batches) -> Batches:
        # The extra element at the end holds the total document count.
        doc_freqs = np.zeros(_NUM_FEATURES + 1, np.int64)
        for text in (text for batch in batches for text in batch["data"]):
            doc_freqs[_ngram_counts(text.as_py())[0]] += 1
            doc_freqs[-1] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = texts.select("data").mapInArrow(
        count_doc_freqs, "feature long, holders long"
    )
    features, counts = (
        partial_counts.groupBy("feature").sum("holders").toArrow().columns
    )
    doc_freqs = np.zeros(_NUM_FEATURES + 1)
    doc_freqs[features.to_numpy()] = counts.to_numpy()
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _spherical_k_means(
    vectors: Sequence[tuple], k: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster sparse unit vectors; return up to ``k`` unit centroids and each vector's distance to the nearest."""
    features, weights = (np.concatenate(arrays) for arrays in zip(*vectors))
    sizes = np.array([len(indices) for indices, _ in vectors])
    starts = np.cumsum(sizes) - sizes
    rng = np.random.default_rng(seed)

    def compute_centroid(member_mask: np.ndarray) -> np.ndarray:
        total = np.bincount(
            features, weights * member_mask.repeat(sizes), _NUM_FEATURES
        ).astype(np.float32)
        return total / np.linalg.norm(total)

    def cosine_distances(centroids: Sequence[np.ndarray]) -> np.ndarray:
        return np.maximum(
            0.0,
            [
                1 - np.add.reduceat(c.take(features) * weights, starts)
                for c in centroids
            ],
        )

    centroids, min_dists = [], np.ones(len(vectors))
    while len(centroids) < k and min_dists.max() > 1e-4:
        centroids.append(
            compute_centroid(
                np.arange(len(vectors))
                == rng.choice(len(vectors), p=min_dists / min_dists.sum())
            )
        )
        min_dists = np.minimum(min_dists, cosine_distances(centroids[-1:])[0])
    for _ in range(_KMEANS_ITERATIONS):
        assignments = cosine_distances(centroids).argmin(axis=0)
        centroids = [
            compute_centroid(assignments == cluster)
            for cluster in np.unique(assignments)
        ]
    return np.array(centroids), cosine_distances(centroids).min(axis=0)


def train_language_centroids(
    docs: DataFrame,
    clusters: int = 4,
    max_examples: int = 1000,
    coverage: float = 0.99,
    seed: int = 42,
) -> LanguageCentroids:
    """Fit centroids from ``text`` and ``lang``, skipping rows with no label or no letters.

    Document frequencies are computed over all labelled rows. Each language gets up to ``clusters``
    centroids, fitted on at most ``max_examples`` of its rows. Its acceptance radius is the
    ``coverage`` quantile of those rows' distances to their nearest centroid.
    """
    labelled = docs.where(col("lang").isNotNull()).select(
        "doc_id", "lang", text_bytes().alias("data")
    )
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"More than {MAX_LANGUAGES} languages")
    idf = _compute_idf(labelled)
    schema = pa.schema(
        {
            "lang": pa.string(),
            "centroid": pa.list_(pa.float32()),
            "radius": pa.float64(),
        }
    )

    def fit_centroids(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        vectors = (
            _tfidf_vector(text.as_py(), idf)
            for batch in batches
            for text in batch["data"]
        )
        # Sort so that the result does not depend on input row order.
        vectors = sorted(
            (v for v in vectors if len(v[0])),
            key=lambda v: (v[1].tobytes(), v[0].tobytes()),
        )
        if vectors:
            centroids, distances = _spherical_k_means(vectors, clusters, seed)
            common_fields = {
                "lang": group_key[0].as_py(),
                "radius": np.quantile(distances, coverage, method="higher"),
            }
            yield pa.RecordBatch.from_pylist(
                [{**common_fields, "centroid": c} for c in centroids], schema
            )

    examples = stratified_sample(labelled, ["lang"], max_examples, seed)
    fitted = examples.groupBy("lang").applyInArrow(
        fit_centroids, "lang string, centroid array<float>, radius double"
    )
    languages, centroids, radii = fitted.toArrow().sort_by("lang").columns
    centroid_matrix = (
        centroids.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
        .T.copy()
    )
    return LanguageCentroids(
        idf, centroid_matrix, languages.to_pylist(), radii.to_numpy()
    )


def identify_languages(docs: DataFrame, model: LanguageCentroids) -> DataFrame:
    """Classify each text, adding ``nearest``, ``score`` (cosine similarity), ``rejected`` and ``language``.

    A text is rejected if it falls outside the nearest centroid's radius. ``language`` is ``und``
    for rejected texts and the ``nearest`` language otherwise. Null texts, texts with no letters,
    and all texts under an empty model are rejected with ``nearest`` set to ``und`` and score 0.
    Ties are broken by language name, ascending. Only the ``text`` column is read.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @arrow_udf("nearest string, score double, rejected boolean")
    def classify(texts: pa.Array) -> pa.Array:
        idf, centroids, languages, radii = broadcast_model.value.values()
        predictions = []
        for text in texts:
            features, weights = _tfidf_vector(text.as_py(), idf)
            if len(features) and languages:
                similarities = weights @ centroids.take(features, axis=0)
                best_idx = similarities.argmax()
                score = min(1.0, float(similarities[best_idx]))
                predictions.append(
                    (
                        languages[best_idx],
                        score,
                        bool(1 - score > radii[best_idx] + 1e-5),
                    )
                )
            else:
                predictions.append((UNDETERMINED, 0.0, True))
        return pa.array(
            predictions,
            pa.struct(
                {"nearest": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
            ),
        )

    prediction = col("_verdict")
    output_columns = {
        name: prediction[name] for name in ("nearest", "score", "rejected")
    }
    output_columns["language"] = when(prediction["rejected"], UNDETERMINED).otherwise(
        prediction["nearest"]
    )
    return (
        docs.withColumn("_verdict", classify(text_bytes()))
        .withColumns(output_columns)
        .drop("_verdict")
    )
