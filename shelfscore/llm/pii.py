"""PII detection using rule-based patterns and a boosted tree classifier.

Email addresses, IPv4 addresses, card numbers that pass the Luhn check and international phone
numbers are always flagged. High-recall patterns generate additional candidate spans. The classifier
scores each by its format and context, and applies a threshold calibrated on held-out examples.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, posexplode, xxhash64

from shelfscore.errors import DataError
from shelfscore.llm.arrays import list_array_to_matrix, apply_text_udf
from shelfscore.llm.boosting import BoostedTrees, fit_boosted_trees
from shelfscore.llm.calibration import fit_sigmoid, sigmoid
from shelfscore.llm.pii_candidates import (
    PII_KINDS,
    PREFILTER_PATTERN,
    Span,
    describe,
    find_spans,
    find_candidate_spans,
)

MAX_CANDIDATES = 50_000
MIN_PRECISION = 0.99

_SPANS_SCHEMA = "array<struct<kind:string,start:int,end:int,probability:double>>"
_HOLDOUT_INTERVAL = 4
_SCORING_BATCH_SIZE = 4096


class SpanModel(NamedTuple):
    """A boosted tree span classifier with sigmoid calibration and a decision threshold."""

    trees: BoostedTrees
    intercept: float
    slope: float
    threshold: float

    def find(self, documents: DataFrame) -> DataFrame:
        """Add the PII ``spans`` in ``text``: ``kind``, ``start``, ``end`` and ``probability``.

        Offsets are in code points, end exclusive, and spans are sorted by kind, then start. Spans
        of different kinds may overlap, but a candidate fully covered by longer ones is dropped.
        Every row is kept, a null text has no spans, and an existing ``spans`` column is replaced.
        """

        def find_in_texts(texts: pa.Array) -> list:
            spans_by_row = self._spans_by_row(texts)
            return [
                [(*span, p) for span, p in spans_by_row.get(row, ())]
                for row in range(len(texts))
            ]

        return documents.withColumn(
            "spans", apply_text_udf(find_in_texts, "text", _SPANS_SCHEMA)
        )

    def redact(self, documents: DataFrame) -> DataFrame:
        """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

        Overlapping spans share one placeholder. Texts without spans, null texts and all other
        columns are unchanged.
        """

        def redact_texts(texts: pa.Array) -> list:
            redacted = [None] * len(texts)
            for row, scored_spans in self._spans_by_row(texts).items():
                redacted[row] = _redact_spans(
                    texts[row].as_py(), [span for span, _ in scored_spans]
                )
            return redacted

        return documents.withColumn(
            "text", coalesce(apply_text_udf(redact_texts, "text", "string"), "text")
        )

    def _chances(self, features: np.ndarray) -> np.ndarray:
        batches = np.array_split(features, 1 + len(features) // _SCORING_BATCH_SIZE)
        margins = np.concatenate([self.trees.margins(batch) for batch in batches])
        return sigmoid(self.intercept + self.slope * margins)

    def _spans_by_row(self, texts: pa.Array) -> dict[int, list[tuple[Span, float]]]:
        spans_by_row, candidates, features = {}, [], []
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, PREFILTER_PATTERN)
        ).to_pylist():
            text = texts[row].as_py()
            rule_spans, candidate_spans = find_spans(text)
            spans_by_row[row] = [(span, 1.0) for span in rule_spans]
            candidates += [(row, span) for span in candidate_spans]
            features += [describe(text, span) for span in candidate_spans]
        probabilities = (
            self._chances(np.array(features, np.int8)).tolist() if candidates else []
        )
        accepted = [
            (*entry, p)
            for entry, p in zip(candidates, probabilities)
            if p >= self.threshold
        ]
        covered = set()
        for row, span, probability in sorted(
            accepted, key=lambda entry: entry[1].start - entry[1].end
        ):
            positions = {(row, position) for position in range(span.start, span.end)}
            if not positions <= covered:
                covered |= positions
                spans_by_row[row].append((span, probability))
        return {
            row: sorted(
                spans,
                key=lambda entry: (PII_KINDS.index(entry[0].kind), entry[0].start),
            )
            for row, spans in spans_by_row.items()
            if spans
        }


def fit_span_model(
    examples: DataFrame,
    max_candidates: int = MAX_CANDIDATES,
    min_precision: float = MIN_PRECISION,
) -> SpanModel:
    """Fit the model on ``examples``: ``text`` with annotated PII ``spans`` (``start``, ``end``).

    At most ``max_candidates`` candidates are sampled by hash. A candidate is labelled positive if
    its intersection over union with an annotated or rule-based span exceeds 0.5. A quarter are held
    out to calibrate the probabilities. The threshold is the lowest value of at least 0.5 that
    achieves ``min_precision`` on the holdout set.
    """

    def label_candidates(texts: pa.Array, annotations: pa.Array) -> list:
        return list(
            map(_build_labelled_candidates, texts.to_pylist(), annotations.to_pylist())
        )

    schema = "array<struct<features:array<int>,label:boolean>>"
    sample = (
        examples.select(
            "text",
            apply_text_udf(label_candidates, "text", schema, "spans").alias("found"),
        )
        .select("text", posexplode("found"))
        .select(xxhash64("text", "pos").alias("lot"), "col.*")
        .orderBy("lot")
        .limit(max_candidates)
        .toArrow()
    )
    features = list_array_to_matrix(sample["features"])
    labels = sample["label"].to_numpy().astype(float)
    is_holdout = np.arange(len(features)) % _HOLDOUT_INTERVAL == 0
    if len(set(labels[~is_holdout])) < 2:
        raise DataError("the examples must hold both personal and harmless candidates")
    trees = fit_boosted_trees(features[~is_holdout], labels[~is_holdout])
    margins = trees.margins(features[is_holdout])
    holdout_labels = labels[is_holdout]
    intercept, slope = fit_sigmoid(
        margins, holdout_labels, np.ones(len(holdout_labels))
    )
    probabilities = sigmoid(intercept + slope * margins)
    thresholds = np.linspace(0.5, 1, 101)
    accepted = probabilities >= thresholds[:, None]
    valid_thresholds = thresholds[
        accepted @ holdout_labels >= min_precision * accepted.sum(axis=1)
    ]
    return SpanModel(trees, intercept, slope, float(valid_thresholds.min(initial=1.0)))


def _build_labelled_candidates(
    text: str, given: list[dict] | None
) -> list[tuple[list[int], bool]]:
    true_spans = [(span["start"], span["end"]) for span in given or ()]
    true_spans += [(span.start, span.end) for span in find_spans(text)[0]]

    def is_positive(span: Span) -> bool:
        return any(
            2 * (min(span.end, end) - max(span.start, start))
            > max(span.end, end) - min(span.start, start)
            for start, end in true_spans
        )

    return [
        (describe(text, span), is_positive(span))
        for span in find_candidate_spans(text, 0, len(text))
    ]


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= position:
            parts += [text[position : span.start], f"[{span.kind.upper()}]"]
        position = max(position, span.end)
    return "".join([*parts, text[position:]])
