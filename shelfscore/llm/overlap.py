"""Exact weighted Jaccard similarity between texts within a tile."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from shelfscore.llm.arrays import sizes_to_offsets, enumerate_groups, iter_row_slices
from shelfscore.llm.bag_minhash import ShingleBags


def merge_similar_groups(
    texts: pa.Array,
    bands: np.ndarray,
    groups: np.ndarray,
    shingle_words: int,
    threshold: float,
) -> np.ndarray:
    """Merge the ``groups`` of similar texts, keeping the smallest group id.

    Two texts are compared only if they share one of their LSH ``bands`` and are not already in the
    same group, so a cluster of near-duplicates takes a single pass.
    """
    bags = [
        ShingleBags.of(texts[rows], shingle_words) for rows in iter_row_slices(texts)
    ]
    weights = np.concatenate([batch.weights for batch in bags])
    occurrences = pa.array(np.concatenate([batch.occurrences() for batch in bags]))
    codes = occurrences.dictionary_encode().indices.to_numpy()
    # Shingle occurrences unique to one text in the tile cannot contribute to any overlap.
    is_shared = np.bincount(codes)[codes] > 1
    offsets = sizes_to_offsets(is_shared)[sizes_to_offsets(weights)]
    shared_codes = codes[is_shared]
    n_shared = np.diff(offsets)

    groups = groups.copy()
    in_row = np.zeros(len(codes), bool)
    for row in range(len(texts) - 1):
        candidates = row + 1 + np.flatnonzero(groups[row + 1 :] != groups[row])
        min_overlap = (
            threshold
            / (1 + threshold)
            * (weights[row] + weights[candidates])
            * (1 - 1e-12)
        )
        can_match = np.minimum(n_shared[row], n_shared[candidates]) >= min_overlap
        can_match[can_match] = (bands[candidates[can_match]] == bands[row]).any(axis=1)
        candidates = candidates[can_match]
        min_overlap = min_overlap[can_match]
        if not len(candidates):
            continue
        row_codes = shared_codes[offsets[row] : offsets[row + 1]]
        pair_idx, code_idx = enumerate_groups(n_shared[candidates])
        in_row[row_codes] = True
        overlaps = np.bincount(
            pair_idx,
            in_row[shared_codes[offsets[candidates][pair_idx] + code_idx]],
            len(candidates),
        )
        in_row[row_codes] = False
        matched_groups = np.append(
            groups[candidates[overlaps >= min_overlap]], groups[row]
        )
        groups[np.isin(groups, matched_groups)] = matched_groups.min()
    return groups
