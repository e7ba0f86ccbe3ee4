"""Synthetic training examples for the PII span model, for corpora without annotations.

Synthetic PII values and similar-looking non-PII values are inserted into snippets of the corpus, so
the model learns the formats and their context keywords against the corpus's own text.
"""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    explode,
    greatest,
    length,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from shelfscore.llm.arrays import apply_text_udf
from shelfscore.llm.pii_candidates import CONTEXT_KEYWORDS, iban_remainder, passes_luhn
from shelfscore.llm.sampling import bounded_sample
from shelfscore.session import checkpointed, create_local_frame

N_EXAMPLES = 8000

# In a format template, <4d> stands for four characters from alphabet d, ?? for the IBAN check
# digits and ! for a card's Luhn check digit.
_ALPHABETS = {
    "d": string.digits,
    "n": "23456789",
    "b": "012",
    "x": "0123456789abcdef",
    "l": string.ascii_lowercase,
    "U": string.ascii_uppercase + string.digits,
    "a": string.ascii_letters + string.digits,
}
# Formats that are PII regardless of context, keyed by the keyword category that may precede them.
_UNAMBIGUOUS_PII_FORMATS = {
    "contact": [
        "+1 (<3d>) <3d>-<4d>",
        "+<2n> <3d> <3d> <4d>",
        "(<1n><2d>) <3d>-<4d>",
        "<1n><2d>-<3d>-<4d>",
        "<1n><2d>.<3d>.<4d>",
        "0<1n> <2d> <2d> <2d> <2d>",
        "0<2d> <4d> <4d>",
        "<6l> [at] <7l> [dot] com",
        "<4l>.<6l>(at)<5l>.org",
        "<5l><2d> @ <6l>.net",
    ],
    "identity": [
        "<3d>-<2d>-<4d>",
        "<2x>:<2x>:<2x>:<2x>:<2x>:<2x>",
        "2<3x>:<4x>:<4x>:<4x>:<3x>:<4x>:<4x>:<4x>",
        "2<3x>:<3x>:<4x>::<4x>:<3x>",
    ],
    "payment": [
        "<15d>!",
        "<4d> <4d> <4d> <3d>!",
        "DE??<18d>",
        "ES?? <4d> <4d> <4d> <4d> <4d>",
        "GB?? <4U> <4d> <4d> <4d> <2d>",
    ],
    "credential": ["<2l>_<4l>_<24a>", "<3l>_<36a>"],
}
# Formats that are PII only when preceded by a keyword from their category.
_AMBIGUOUS_FORMATS = {
    "contact": ["<10d>", "<3d> <3d> <3d>", "<3d>-<4d>", "0<3d>/<7d>"],
    "identity": [
        "<9d>",
        "<8d>",
        "19<2d>-0<1n>-<1b><1n>",
        "<1b><1n>.0<1n>.19<2d>",
        "0<1n>/<1b><1n>/20<2b>",
    ],
    "payment": ["<16d>", "<4d> <4d> <4d> <4d>", "<12d>"],
    "credential": [
        "<40x>",
        "<32x>",
        "<64x>",
        "<20U>",
        "<14a>",
        "<28a>",
        "<8x>-<4x>-<4x>-<4x>-<12x>",
    ],
}
_NON_PII_FORMATS = [
    "978-<1d>-<3d>-<5d>-<1d>",
    "<1n>.<2d>.<4d>.<1d>",
    "<1b><1d>:<1b><1d>:<1b><1d>",
    "19<2d>-20<2b>",
    "<1n> <3d> <3d>",
    "<1n>.<8d>",
    "<2d> <1d> <3d> <2d> <1d>",
    "20<2b>-0<1n>-<1b><1n> <1b><1d>",
    "<5l>/<6l>/<4l><1d>",
    "<7l>-<5l>-<2d>",
    "<2d> @ <1n>.<2d>",
]
_KEYWORD_SEPARATORS = [" ", ": ", " = ", ' = "', "=", " is ", " no. ", " number "]
_PLACEHOLDER = re.compile(r"<(\d+)(\w)>")
_SNIPPET_LENGTH = 200
_CONTEXT_WORDS = 8
_EXAMPLE_SCHEMA = "text string, spans array<struct<start:int,end:int>>"


def generate_synthetic_examples(
    documents: DataFrame, n_examples: int = N_EXAMPLES, seed: int = 0
) -> DataFrame:
    """Generate about ``n_examples`` short texts annotated with their PII ``spans``.

    The surrounding text comes from a hash-based sample of at most ``n_examples`` documents.
    """
    text_hash = xxhash64("text", lit(seed))
    snippet_start = pmod(
        text_hash, greatest(length("text") - _SNIPPET_LENGTH, lit(1))
    ).cast("int")
    snippets = documents.select(
        text_hash, substring("text", snippet_start, _SNIPPET_LENGTH)
    ).toDF("lot", "text")
    sample_df = bounded_sample(snippets, documents.count(), n_examples - 1, "lot")
    # Add one empty context so that examples are still generated when there are no documents.
    empty_context = create_local_frame(
        documents.sparkSession, [(0, "")], "lot long, text string"
    )
    contexts = checkpointed(sample_df.distinct()).union(empty_context)
    replica_ids = sequence(lit(1), lit(round(n_examples / contexts.count())))
    replicated_df = contexts.withColumn("use", explode(replica_ids))
    example = apply_text_udf(
        _generate_example_batch, "text", _EXAMPLE_SCHEMA, xxhash64("lot", "use")
    )
    return replicated_df.select(example.alias("example")).select("example.*")


def _generate_example_batch(contexts: pa.Array, seeds: pa.Array) -> list[dict]:
    examples = []
    for context, seed in zip(contexts.to_pylist(), seeds.to_pylist(), strict=True):
        rng = random.Random(seed)
        category, template, is_pii = _sample_example_spec(rng)
        # Drop words containing digits or "@": they could be real PII, which would go unlabelled.
        words = [word for word in context.split() if not re.search("[0-9@]", word)]
        keyword = (
            rng.choice(CONTEXT_KEYWORDS[category].split())
            + rng.choice(_KEYWORD_SEPARATORS)
            if category
            else ""
        )
        prefix = " ".join([*words[:_CONTEXT_WORDS], keyword])
        value = _fill_placeholders(template, rng)
        text = " ".join([prefix + value, *words[_CONTEXT_WORDS : 2 * _CONTEXT_WORDS]])
        span = {"start": len(prefix), "end": len(prefix) + len(value)}
        examples.append({"text": text, "spans": [span] if is_pii else []})
    return examples


def _sample_example_spec(rng: random.Random) -> tuple[str | None, str, bool]:
    """Sample an optional keyword category, a format template and the PII label for the pair."""
    category = rng.choice(list(_UNAMBIGUOUS_PII_FORMATS))
    draw = rng.random()
    if draw < 0.25:
        return (
            rng.choice([category, None]),
            rng.choice(_UNAMBIGUOUS_PII_FORMATS[category]),
            True,
        )
    if draw < 0.5:
        return category, rng.choice(_AMBIGUOUS_FORMATS[category]), True
    templates = _AMBIGUOUS_FORMATS[category] if draw < 0.8 else _NON_PII_FORMATS
    return rng.choice(["impersonal", None]), rng.choice(templates), False


def _fill_placeholders(template: str, rng: random.Random) -> str:
    value = _PLACEHOLDER.sub(
        lambda m: "".join(rng.choices(_ALPHABETS[m[2]], k=int(m[1]))), template
    )
    if "??" in value:
        value = value.replace(
            "??", f"{98 - iban_remainder(value.replace('??', '00')):02}"
        )
    if "!" in value:
        candidates = (value.replace("!", digit) for digit in string.digits)
        value = next(card for card in candidates if passes_luhn(card.replace(" ", "")))
    return value.upper() if rng.random() < 0.1 else value
