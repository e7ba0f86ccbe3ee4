"""Find class-discriminative terms using log-odds with a Dirichlet prior (Monroe et al., 2008).

Each word is scored on its full form and on its first few bytes, so unseen inflections of a known
stem still match. Words are counted once per document, so a single repetitive text cannot make a
term significant.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc

from shelfscore.llm.arrays import (
    GOLDEN_GAMMA,
    read_uint64_prefixes,
    iter_row_slices,
    sanitize_text,
)
from shelfscore.llm.words import WordBatch, split_words

STEM_BYTES = (4, 5, 6, 7)
# Total pseudocount of the prior, split between the classes in proportion to the sample.
PRIOR_COUNTS = 2.0
# Minimum log-likelihood ratio (against class independence) and log-odds for a significant term.
MIN_EVIDENCE = 10.0
MIN_LOG_ODDS = 2.5
MAX_TERMS = 500_000

_TERM_BITS = 44
_FILTER_BITS = 20


class Lexicon(NamedTuple):
    """Sorted term hashes, their counts in positive and negative texts, and the base rate."""

    terms: np.ndarray
    marked: np.ndarray
    others: np.ndarray
    base_rate: float

    def word_scores(
        self, words: WordBatch, train_labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the highest log-odds among each word's significant terms, or 0 if it has none.

        Pass ``train_labels`` for leave-one-out scoring of training texts. Each text's own counts
        are then subtracted, so it is scored as if it were unseen.
        """
        scores = np.zeros(len(words.hashes))
        doc_indices = words.owners
        prefix_filter = np.zeros(2**_FILTER_BITS, bool)
        prefix_filter[self.terms >> _TERM_BITS - _FILTER_BITS] = True
        for terms in _iter_term_hashes(words):
            word_idx = np.flatnonzero(prefix_filter[terms >> _TERM_BITS - _FILTER_BITS])
            term_idx = self.terms.searchsorted(terms[word_idx]) % max(
                len(self.terms), 1
            )
            is_known = self.terms[term_idx] == terms[word_idx]
            word_idx = word_idx[is_known]
            positives = self.marked[term_idx[is_known]]
            negatives = self.others[term_idx[is_known]]
            if train_labels is not None:
                _, group_ids = np.unique(
                    doc_indices[word_idx] << _TERM_BITS | terms[word_idx],
                    return_inverse=True,
                )
                in_doc_counts = np.bincount(
                    group_ids,
                    _is_first_occurrence(doc_indices[word_idx], words.hashes[word_idx]),
                )[group_ids]
                labels = train_labels[doc_indices[word_idx]]
                positives = positives - in_doc_counts * labels
                negatives = negatives - in_doc_counts * (1 - labels)
            scores[word_idx] = np.maximum(
                scores[word_idx], marker_log_odds(positives, negatives, self.base_rate)
            )
        return scores


def marker_log_odds(
    positives: np.ndarray, negatives: np.ndarray, base_rate: float
) -> np.ndarray:
    """Compute each term's posterior log-odds ratio from its counts, or 0 if not significant."""
    n = np.maximum(positives + negatives, 1)
    llr = positives * np.log(np.maximum(positives, 1) / (n * base_rate))
    llr += negatives * np.log(np.maximum(negatives, 1) / (n * (1 - base_rate)))
    lift = (positives / base_rate + PRIOR_COUNTS) / (
        negatives / (1 - base_rate) + PRIOR_COUNTS
    )
    return np.where(
        (llr >= MIN_EVIDENCE) & (np.log(lift) >= MIN_LOG_ODDS), np.log(lift), 0.0
    )


def fit_lexicon(
    examples: DataFrame, base_rate: float, max_terms: int = MAX_TERMS
) -> Lexicon:
    """Count terms in ``examples`` (``text``, ``label``) and keep the top ``max_terms`` by log-odds.

    ``base_rate`` is the fraction of all text that belongs to positive examples.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = [
                _encode_labelled_terms(batch[row_slice])
                for row_slice in iter_row_slices(batch["text"])
            ]
            encoded, counts = np.unique(np.concatenate(chunks), return_counts=True)
            yield pa.record_batch(
                {"term": encoded >> 1, "marked": counts * (encoded & 1), "n": counts}
            )

    def log_odds_upper_bound(positives: pa.Array, negatives: pa.Array) -> pa.Array:
        negatives_minus_one = np.maximum(negatives.to_numpy() - 1, 0)
        return pa.array(
            marker_log_odds(positives.to_numpy(), negatives_minus_one, base_rate)
        )

    log_odds_udf = arrow_udf(log_odds_upper_bound, "double").asNondeterministic()
    top_terms = (
        examples.select(sanitize_text("text").alias("text"), col("label").cast("long"))
        .mapInArrow(count_terms, "term long, marked long, n long")
        .groupBy("term")
        .agg(
            F.sum("marked").alias("marked"),
            (F.sum("n") - F.sum("marked")).alias("others"),
        )
        .filter(col("marked") > 1)
        .withColumn("log_odds", log_odds_udf("marked", "others"))
        .filter(col("log_odds") > 0)
        .orderBy(desc("log_odds"), "term")
        .limit(max_terms)
        .toArrow()
        .sort_by("term")
    )
    return Lexicon(
        *(top_terms[name].to_numpy() for name in ("term", "marked", "others")),
        base_rate,
    )


def _iter_term_hashes(words: WordBatch) -> Iterator[np.ndarray]:
    """Yield the term hashes of all words, first for whole words and then for each stem length."""
    shift = np.uint64(64 - _TERM_BITS)
    yield (words.hashes >> shift).view(np.int64)
    prefixes = read_uint64_prefixes(words.data, words.starts, words.ends - words.starts)
    for n_bytes in STEM_BYTES:
        stems = (prefixes & np.uint64(256**n_bytes - 1)) << np.uint64(8) | np.uint64(
            n_bytes
        )
        yield (stems * GOLDEN_GAMMA >> shift).view(np.int64)


def _encode_labelled_terms(examples: pa.RecordBatch) -> np.ndarray:
    """Return the term hashes of each text's distinct words, with its label in the lowest bit."""
    words = split_words(examples["text"])
    is_first = _is_first_occurrence(words.owners, words.hashes)
    labels = examples["label"].to_numpy()[words.owners[is_first]]
    return np.concatenate(
        [terms[is_first] << 1 | labels for terms in _iter_term_hashes(words)]
    )


def _is_first_occurrence(doc_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    is_first = np.zeros(len(hashes), bool)
    is_first[np.unique(hashes + doc_indices.view(np.uint64), return_index=True)[1]] = (
        True
    )
    return is_first
