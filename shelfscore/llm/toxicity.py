"""Detect toxic passages as maximal scoring segments over word log-odds.

Each lexicon term adds its log-odds and every word incurs a small penalty, so a passage scores high
only where lexicon terms are dense. Segments also arise by chance in clean text. Their rate and
exponential tail define the extreme-value distribution of Karlin and Altschul (1990), which maps a
score to an E-value: the expected number of such segments in a clean text of the same length.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_and,
    bool_or,
    broadcast,
    col,
    exp,
    explode,
    greatest,
    lit,
    log,
    log1p,
    octet_length,
    size,
    struct,
    transform,
)

from shelfscore.llm.arrays import (
    build_list_array,
    matrix_to_list_array,
    mix64,
    apply_text_udf,
    find_run_offsets,
)
from shelfscore.llm.calibration import (
    compute_score_histogram,
    fit_sigmoid,
    clean_labels,
)
from shelfscore.llm.lexicon import MAX_TERMS, MIN_LOG_ODDS, Lexicon, fit_lexicon
from shelfscore.llm.lookups import unique_column_name
from shelfscore.llm.sampling import bounded_sample
from shelfscore.llm.segments import find_maximal_segments
from shelfscore.llm.words import split_words
from shelfscore.session import checkpointed

THRESHOLD = 0.7
MAX_EXAMPLES = 100_000
WORD_COST = 0.02
MAX_E_VALUE = 0.05

_SCAN_SCHEMA = "n_words long, segments array<struct<start:long,end:long,score:double>>"
_DEDUP_BANDS = 6


class SegmentNullModel(NamedTuple):
    """Null model: expect ``rate * n * exp(-decay * s)`` segments of score ``s`` in ``n`` clean words."""

    rate: float
    decay: float

    def surprise(self, scan: Column, segment: Column) -> Column:
        """Return the negative log of a segment's E-value."""
        return self.decay * segment.score - log(self.rate * scan.n_words)

    def evidence(self, scan: Column) -> Column:
        """Return ``log1p`` of the sum statistic over segments with an E-value below 1."""

        def add_segment(acc: Column, segment: Column) -> Column:
            return acc + greatest(self.surprise(scan, segment), lit(0.0))

        return log1p(aggregate(scan.segments, lit(0.0), add_segment))


class ToxicityModel(NamedTuple):
    """A fitted lexicon, segment null model and sigmoid calibration from evidence to probability."""

    lexicon: Lexicon
    word_cost: float
    chance: SegmentNullModel
    intercept: float
    slope: float

    def score(
        self,
        documents: DataFrame,
        threshold: float = THRESHOLD,
        max_e_value: float = MAX_E_VALUE,
    ) -> DataFrame:
        """Add ``score``, ``predicted`` and ``passages`` columns for ``text``, without a shuffle.

        ``passages`` holds the segments with an E-value of at most ``max_e_value``, as code-point
        offsets. All rows are kept; null text is treated as empty and gets the lowest score.
        Existing columns with these three names are overwritten.
        """
        scan_name = unique_column_name(documents, "scan")
        scan = col(scan_name)

        def with_e_value(segment: Column) -> Column:
            return segment.withField(
                "e_value", exp(-self.chance.surprise(scan, segment))
            )

        score = 1 / (1 + exp(-self.intercept - self.slope * self.chance.evidence(scan)))
        segments = transform(scan.segments, with_e_value)
        output_columns = {
            "score": score,
            "predicted": (score >= threshold).cast("int"),
            "passages": F.filter(
                segments, lambda segment: segment.e_value <= max_e_value
            ),
        }
        scanned = documents.withColumn(
            scan_name, _scan_segments(self.lexicon, self.word_cost)
        )
        return scanned.withColumns(output_columns).drop(scan_name)

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, with only their original columns."""
        scored = self.score(
            documents.select(struct("*").alias("row"), "text"), threshold
        )
        return scored.filter(col("predicted") == 0).select("row.*")


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    word_cost: float = WORD_COST,
) -> ToxicityModel:
    """Fit a model on ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``).

    At most ``max_examples`` labels are sampled by a hash of the id, and near-duplicates and
    repeated rows are deduplicated. Null and conflicting labels are dropped. If there are no labels
    or no positive labels, no text reaches the threshold.
    """
    sample = _sample_training_examples(documents, labels, max_examples)
    examples = documents.select("doc_id", "text").join(broadcast(sample), "doc_id")
    fraction_expr = (F.sum(col("size") * col("label")) + 1) / (F.sum("size") + 2)
    toxic_fraction, has_duplicates = sample.agg(
        fraction_expr, bool_or("is_repeated")
    ).first()
    if has_duplicates:
        examples = examples.distinct()
    lexicon = fit_lexicon(examples, toxic_fraction or 0.5, max_terms)

    scan, is_clean = col("scan"), 1 - col("label")
    scans = checkpointed(
        examples.select(
            "label", _scan_segments(lexicon, word_cost, "label").alias("scan")
        )
    )
    score_sum = aggregate(scan.segments.score, lit(0.0), lambda acc, score: acc + score)
    totals = (
        F.sum(is_clean * x) for x in (scan.n_words, size(scan.segments), score_sum)
    )
    n_words, n_segments, total_score = (
        total or 0 for total in scans.agg(*totals).first()
    )
    # A pseudocount of one minimum-score segment keeps the model finite if clean texts have none.
    null_model = SegmentNullModel(
        (n_segments + 1) / (n_words + 1),
        (n_segments + 1) / (total_score + MIN_LOG_ODDS),
    )

    histogram = compute_score_histogram(
        scans, null_model.evidence(scan), 0.0, math.log(1e9)
    )
    intercept, slope = fit_sigmoid(*histogram)
    return ToxicityModel(lexicon, word_cost, null_model, intercept, max(slope, 0.0))


def _scan_segments(lexicon: Lexicon, word_cost: float, *label_cols: str) -> Column:
    """Return the word count and maximal segments of ``text``, scored leave-one-out if labelled."""

    def scan_texts(texts: pa.Array, labels: pa.Array | None = None) -> pa.Array:
        words = split_words(texts)
        scores = lexicon.word_scores(
            words, None if labels is None else labels.to_numpy()
        )
        hits = np.flatnonzero(scores > word_cost)
        segment_rows = []
        for text_hits in np.split(
            hits, find_run_offsets(words.bounds.searchsorted(hits, "right"))[1:-1]
        ):
            # Index from the first hit so scores do not depend on the text's position in the batch.
            origin = text_hits[0] if len(text_hits) else 0
            scored_hits = zip(
                (text_hits - origin).tolist(), scores[text_hits].tolist(), strict=True
            )
            segment_rows += [
                (origin + a, origin + b - 1, s)
                for a, b, s in find_maximal_segments(scored_hits, word_cost)
            ]
        table = np.array(segment_rows).reshape(-1, 3)
        first_words, last_words = table[:, :2].astype(np.int64).T
        text_indices = words.bounds.searchsorted(first_words, "right") - 1
        spans = words.code_points(
            text_indices, np.array([words.starts[first_words], words.ends[last_words]])
        )
        segments = pa.StructArray.from_arrays(
            [*spans, table[:, 2]], ["start", "end", "score"]
        )
        segments_per_text = build_list_array(
            segments, first_words.searchsorted(words.bounds)
        )
        return pa.StructArray.from_arrays(
            [words.counts, segments_per_text], ["n_words", "segments"]
        )

    return apply_text_udf(scan_texts, "text", _SCAN_SCHEMA, *label_cols)


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` ids with ``label`` and ``size``, deduplicated by MinHash LSH.

    Without deduplication, every rare word in a heavily duplicated text would look predictive.
    """

    def compute_band_keys(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        shingles, first_words = words.ngrams(5)
        starts = first_words.searchsorted(words.bounds[:-1][words.counts > 0])
        signatures = np.zeros((len(texts), 2 * _DEDUP_BANDS), np.uint64)
        for column in range(2 * _DEDUP_BANDS):
            shingles = mix64(shingles)
            signatures[words.counts > 0, column] = np.minimum.reduceat(shingles, starts)
        return matrix_to_list_array(
            (mix64(signatures[:, ::2]) + signatures[:, 1::2]).view(np.int64)
        )

    valid_labels = clean_labels(labels)
    sample = bounded_sample(valid_labels, valid_labels.count(), max_examples, "doc_id")
    examples = documents.select("doc_id", "text").join(broadcast(sample), "doc_id")
    keys = apply_text_udf(compute_band_keys, "text", "array<long>").alias("keys")
    keyed = examples.select("doc_id", "label", octet_length("text").alias("size"), keys)
    is_first = col("doc_id") == F.min("doc_id").over(Window.partitionBy("label", "key"))
    return checkpointed(
        keyed.select("doc_id", "label", "size", explode("keys").alias("key"))
        .groupBy("doc_id", "label", "size", "key")
        .count()
        .withColumn("is_first", is_first)
        .groupBy("doc_id", "label")
        .agg(
            F.max("size").alias("size"),
            (F.sum("count") > _DEDUP_BANDS).alias("is_repeated"),
            bool_and("is_first").alias("kept"),
        )
        .filter("kept")
    )
