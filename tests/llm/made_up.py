"""Synthetic test text generated from random syllables."""

import random

from shelfscore.session import create_local_frame

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé ñu öl".split()
_VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ("", *_SYLLABLES[:8])
]


def random_words(seed, n_words):
    return random.Random(seed).choices(_VOCABULARY, k=n_words)


def random_prose(seed, n_words):
    """Generate text with nine words per sentence and three sentences per line."""
    words = random_words(seed, n_words)
    sentences = [
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def replace_words(text, positions, prefix="x"):
    """Replace the words at the given positions with ``prefix`` followed by the position."""
    return " ".join(
        f"{prefix}{i}" if i in positions else w for i, w in enumerate(text.split())
    )


def make_documents(spark, rows, partitions=3):
    """Create a DataFrame from (doc_id, text) tuples or plain texts, whose ID is their index."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return create_local_frame(spark, pairs, "doc_id long, text string").repartition(
        partitions
    )
