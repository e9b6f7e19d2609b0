"""Document quality scoring with a line-level conditional random field (CRF).

Each line is classified as good or bad from its own features and those of adjacent lines. A
document's score is the length-weighted mean of its lines' probabilities of being good, i.e. the
expected fraction of good text. The features are structural rather than lexical, so one model works
for all languages that separate words with spaces.
"""

import operator
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    posexplode,
    struct,
    xxhash64,
)

from skillsift.llm import arrays
from skillsift.llm.chain_crf import ChainCrf
from skillsift.llm.runtime import (
    evaluate_once,
    ship_package,
    sample_training_rows,
    text_or_empty,
)

# The fraction of a line in each byte class is a feature: uppercase letters, digits, whitespace,
# prose punctuation, and other symbols.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t\r",
    ".,;:'\"()-",
    "!#$%&*+/<=>?@[\\]^_`{|}~",
)
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_BYTE_CLASSES)
            if chr(byte) in chars
        ),
        255,
    )
    for byte in range(256)
)
_SENTENCE_ENDS = (b".", b"?", b"!", b'"')
_N_FEATURES = len(_BYTE_CLASSES) + 7
_LINES_PER_CHAIN = 32
_BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class QualityModel:
    """A fitted CRF, with the means and standard deviations used to standardise its features."""

    field: ChainCrf
    means: np.ndarray
    deviations: np.ndarray

    def judge(self, texts: list[bytes]) -> tuple[np.ndarray, pa.ListArray]:
        """Return each text's quality score and per-line probabilities."""
        features, lengths, offsets = _extract_line_features(texts)
        is_first = np.zeros(len(lengths), bool)
        is_first[offsets[:-1]] = True
        crf_features = _add_neighbour_features(
            (features - self.means) / self.deviations, is_first
        )
        line_scores = self.field.marginals(crf_features, is_first)
        weights, starts = lengths + 1, offsets[:-1]
        scores = np.add.reduceat(weights * line_scores, starts) / np.add.reduceat(
            weights, starts
        )
        return scores.round(9), arrays.to_list_array(line_scores.round(9), offsets)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8000,
    max_lines: int = 80_000,
) -> QualityModel:
    """Fit a model on ``labels`` (``doc_id``, ``quality`` 0 or 1) and the matching document texts.

    Samples at most ``max_documents`` labelled documents by id hash, and at most ``max_lines`` of
    their lines. Each line inherits its document's label. Training chains cross document boundaries
    so that the CRF sees transitions between good and bad text, like those that occur within
    mixed-quality documents.

    Null labels and ids with conflicting labels are ignored; duplicate rows count once. With no
    labels, every score is 0.5.
    """
    ship_package(docs.sparkSession)

    @arrow_udf("array<array<float>>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays.iter_blocks(batches, _BLOCK_BYTES):
            features, _, offsets = _extract_line_features(texts.to_pylist())
            row_offsets = np.arange(len(features) + 1) * _N_FEATURES
            yield arrays.to_list_array(
                arrays.to_list_array(features.ravel(), row_offsets), offsets
            )

    quality = col("quality").cast("int")
    valid_labels = labels.filter(quality.isin(0, 1))
    mean_labels = valid_labels.groupBy("doc_id").agg(avg(quality).alias("label"))
    sampled_labels = sample_training_rows(
        mean_labels.filter(col("label").isin(0, 1)), max_documents, valid_labels.count()
    )
    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
    labelled_docs = texts.join(broadcast(sampled_labels), "doc_id").distinct()
    lines = labelled_docs.select(
        "doc_id",
        "label",
        xxhash64("text").alias("content"),
        posexplode(extract_features("text")).alias("line", "features"),
    )
    sampled_lines = lines.orderBy(xxhash64("doc_id"), "content", "line").limit(
        max_lines
    )
    sample = sampled_lines.select(col("label").cast("long"), "features").toArrow()

    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _N_FEATURES)
    )
    stats_input = (
        features.astype(np.float64) if len(features) else np.zeros((1, _N_FEATURES))
    )
    means = stats_input.mean(axis=0)
    deviations = np.maximum(stats_input.std(axis=0), 0.05)
    is_first = np.arange(len(features)) % _LINES_PER_CHAIN == 0
    crf_features = _add_neighbour_features((features - means) / deviations, is_first)
    crf = ChainCrf.fit(crf_features, sample["label"].to_numpy(), is_first)
    return QualityModel(crf, means, deviations)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a document-level ``score`` from 0 to 1 and the underlying ``line_scores``.

    Only ``text`` is used. Null or empty text is treated as one empty line. Rows are scored
    independently, so duplicates are preserved and empty input gives empty output. Other columns are
    preserved unless they share a name with an output column. No shuffle is required.
    """
    ship_package(docs.sparkSession)
    output_cols = ["score", "line_scores"]

    @arrow_udf("score double, line_scores array<double>")
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays.iter_blocks(batches, _BLOCK_BYTES):
            yield pa.StructArray.from_arrays(
                model.judge(texts.to_pylist()), output_cols
            )

    result = evaluate_once(score_texts(text_or_empty().cast("binary"))).alias("result")
    return (
        docs.drop(*output_cols)
        .select(struct("*").alias("row"), result)
        .select("row.*", "result.*")
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows whose text scores at least ``min_score``, with their columns unchanged."""
    scored = score_quality(docs.select(struct("*").alias("row"), "text"), model)
    return scored.filter(col("score") >= min_score).select("row.*")


def _extract_line_features(
    texts: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features and lengths of all lines, and the line offsets of each text."""
    offsets = arrays.lengths_to_offsets(
        np.array([text.count(b"\n") + 1 for text in texts])
    )
    line_stats = (
        _compute_line_stats(line) for text in texts for line in text.split(b"\n")
    )
    counts = np.fromiter(line_stats, (np.float32, _N_FEATURES - 1), offsets[-1])
    (
        length,
        n_words,
        n_distinct,
        n_adjacent_repeats,
        is_capitalised,
        ends_sentence,
        *class_counts,
    ) = counts.T
    per_byte = 1 / np.maximum(length, 1)
    per_word = 1 / np.maximum(n_words, 1)
    features = np.column_stack(
        [
            np.log1p(length),
            np.log1p(length * per_word),
            (n_words - n_distinct) * per_word,
            n_adjacent_repeats * per_word,
            is_capitalised,
            ends_sentence,
            np.sqrt(class_counts[-1] * per_byte),
            *(count * per_byte for count in class_counts),
        ]
    )
    return features, length.astype(np.float64), offsets


def _compute_line_stats(line: bytes) -> tuple[int, ...]:
    words = line.split()
    class_ids = line.translate(_BYTE_TO_CLASS)
    return (
        len(line),
        len(words),
        len(set(words)),
        sum(map(operator.eq, words, words[1:])),
        line[:4].decode(errors="ignore")[:1].isupper(),
        line.rstrip().endswith(_SENTENCE_ENDS),
        *map(class_ids.count, range(len(_BYTE_CLASSES))),
    )


def _add_neighbour_features(features: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    """Append the features of the previous and next lines, and a bias term.

    At chain boundaries, a line's own features replace those of the missing neighbour.
    """
    indices = np.arange(len(features))
    prev_idx = indices - ~is_first
    next_idx = indices + ~np.roll(is_first, -1)
    return np.column_stack(
        [features, features[prev_idx], features[next_idx], np.ones(len(features))]
    )
