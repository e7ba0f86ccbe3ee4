"""Encode DataFrame columns as a numeric feature vector.

Fitting produces a ``FeatureLayout``, which describes each vector position and can be saved and
loaded. With one entry per position, it is about the size of a single encoded row. An ordinal
feature takes one position regardless of cardinality, so large sets of levels stay in lookup tables.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property, partial
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    crc32,
    get,
    inline,
    lit,
    struct,
    zeroifnull,
)

from shelfscore.functions.numbers import literal_array, fill_missing, named
from shelfscore.operators import joins
from shelfscore.operators.columns import (
    deduplicate_column_names,
    numeric_columns,
    stack,
    text_columns,
)
from shelfscore.operators.impute import column_means
from shelfscore.operators.ordering import add_row_numbers
from shelfscore.session import run_concurrently
from shelfscore.sources.results import ResultFolder

NUMBER = "number"
ORDINAL = "ordinal"
INDICATOR = "indicator"

# Maximum number of ordinal levels to inline in the query plan. Larger sets use a lookup join.
INLINE_LEVELS = 1_000

CONSTANT_POSITION = -1

_NULL_LEVEL_NAME = "nan"
_LEVELS_PER_BUCKET = 16

LevelCounts = Mapping[str | None, int]


@dataclass(frozen=True)
class Feature:
    """One position of a feature vector.

    A ``number`` is its source column with missing values replaced by ``fill``. An ``ordinal`` is
    the value's index in ``levels``, or -1 if unseen; if ``levels`` is empty, the layout's lookup
    table is used. An ``indicator`` is 1 where the value equals its single level and 0 otherwise.
    ``n_rows`` is the number of training rows that support the feature.
    """

    name: str
    source: str
    kind: str = NUMBER
    fill: float | None = None
    levels: tuple[str | None, ...] = ()
    n_rows: int | None = None

    @property
    def code_column(self) -> str | None:
        """The name of the column that `FeatureLayout.with_codes` adds for this feature, if any."""
        return (
            f"_code_of_{self.source}"
            if self.kind == ORDINAL and not self.levels
            else None
        )

    def column(self) -> Column:
        """Return an expression for the feature's value as a double."""
        if self.code_column:
            return fill_missing(self.code_column, -1)
        if self.kind == NUMBER:
            return fill_missing(self.source, self.fill)
        if self.kind == INDICATOR:
            return named(self.source).eqNullSafe(self.levels[0]).cast("double")
        return encode_level(self.source, self.levels) - 1.0


class IndicatorGroup(NamedTuple):
    """One column's indicator positions and the 1-based index of a row's level (0 for none)."""

    positions: list[int]
    level: Column


@dataclass(frozen=True)
class FeatureLayout:
    """The ordered features of a vector. Its expressions apply to the output of `with_codes`.

    ``codes`` maps column names to lookup tables of ``level``, ``code`` and training count ``n``.
    """

    features: tuple[Feature, ...]
    codes: Mapping[str, DataFrame] = field(default_factory=dict, compare=False)

    def __len__(self) -> int:
        return len(self.features)

    @property
    def names(self) -> list[str]:
        """The feature names, in vector order."""
        return [feature.name for feature in self.features]

    def with_codes(self, frame: DataFrame) -> DataFrame:
        """Join ordinal codes from their lookup tables, broadcasting the small tables."""
        row = struct(*map(named, frame.columns))
        for feature in (feature for feature in self.features if feature.code_column):
            # Wrap the join key in a struct to make the join null-safe.
            lookup_df = self.codes[feature.source].withColumn("_level", struct("level"))
            codes_df = lookup_df.select(
                "_level", col("code").alias(feature.code_column)
            )
            frame = frame.withColumn(
                "_level", struct(named(feature.source).alias("level"))
            )
            if joins.fits_broadcast(*joins.measure(lookup_df, "level")):
                frame = frame.join(broadcast(codes_df), "_level", "left")
            else:
                hot_keys = joins.find_hot_keys(frame, "_level")
                frame = joins.salted_join(
                    frame, codes_df, "_level", "left", hot=hot_keys, spread_by=row
                )
            frame = frame.drop("_level")
        return frame

    def encode(self, frame: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
        """Select ``passthrough_cols`` and the encoded vector as ``features``."""
        return self.with_codes(frame).select(
            *passthrough_cols, self.vector().alias("features")
        )

    def columns(self) -> list[Column]:
        """Return one expression per feature."""
        return [feature.column() for feature in self.features]

    def vector(self) -> Column:
        """Assemble an ``array<double>``, using one lookup for a column's consecutive indicators."""
        parts = []
        groups = groupby(
            self.features, lambda f: f.source if f.kind == INDICATOR else None
        )
        for source, group in groups:
            if source is None:
                parts.append(array(*[feature.column() for feature in group]))
            else:
                levels = [feature.levels[0] for feature in group]
                parts.append(one_hot(encode_level(source, levels) - 1, len(levels)))
        return concat(array(), *parts).cast("array<double>")

    def stack(self, frame: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
        """Unpivot the features into ``position`` and ``value`` rows, omitting zero indicators.

        Each input row also emits a 1 at ``CONSTANT_POSITION`` so that aggregations can count rows.
        """
        pairs = [(lit(CONSTANT_POSITION), lit(1.0))]
        pairs += [
            (lit(pos), self.features[pos].column()) for pos in self.single_positions
        ]
        for positions, level in self.families:
            pairs.append(
                (get(literal_array(positions, "array<int>"), level - 1), lit(1.0))
            )
        structs = [
            struct(pos.alias("position"), value.alias("value")) for pos, value in pairs
        ]
        stacked_df = self.with_codes(frame).select(
            *passthrough_cols, inline(array(*structs))
        )
        return stacked_df.filter(col("position").isNotNull())

    @property
    def single_positions(self) -> list[int]:
        """The positions of the features that are not indicators."""
        return [
            pos
            for pos, feature in enumerate(self.features)
            if feature.kind != INDICATOR
        ]

    @cached_property
    def families(self) -> list[IndicatorGroup]:
        """The indicator features, grouped by source column."""
        levels_by_column = defaultdict(dict)
        for position, feature in enumerate(self.features):
            if feature.kind == INDICATOR:
                levels_by_column[feature.source][position] = feature.levels[0]
        return [
            IndicatorGroup(list(levels), encode_level(column, list(levels.values())))
            for column, levels in levels_by_column.items()
        ]

    def keep(self, positions: Iterable[int]) -> FeatureLayout:
        """Return a layout with only the given positions, in their original order."""
        return FeatureLayout(
            tuple(self.features[position] for position in sorted(positions)), self.codes
        )

    def to_document(self) -> dict:
        """Convert the layout to a JSON-serializable dict."""
        return {"features": [asdict(feature) for feature in self.features]}

    @classmethod
    def from_document(cls, document: Mapping) -> FeatureLayout:
        """Deserialize a layout from the output of ``to_document``."""
        fields = [
            {**entry, "levels": tuple(entry["levels"])}
            for entry in document["features"]
        ]
        return cls(tuple(Feature(**entry) for entry in fields))

    def store(self, results: ResultFolder, name: str, **metadata: object) -> None:
        """Write any lookup tables as ``<name>_codes_<position>``, then the document ``name``."""
        for pos, feature in enumerate(self.features):
            if feature.code_column:
                results.write_table(f"{name}_codes_{pos}", self.codes[feature.source])
        results.write_document(name, {**self.to_document(), **metadata})

    @classmethod
    def load(cls, results: ResultFolder, name: str) -> FeatureLayout:
        """Load the layout that `store` saved under ``name``."""
        features = cls.from_document(results.read_document(name)).features
        codes = {
            feature.source: results.read_table(f"{name}_codes_{pos}")
            for pos, feature in enumerate(features)
            if feature.code_column
        }
        return cls(features, codes)


def encode_level(column: str, levels: Sequence[str | None]) -> Column:
    """Return the 1-based index of the column's value in ``levels``, or 0 if it is not found.

    Levels are hashed into buckets, so each row needs few comparisons regardless of cardinality.
    """
    buckets = [{} for _ in range(1 + len(levels) // _LEVELS_PER_BUCKET)]
    for code, level in enumerate(levels, start=1):
        if level is not None:
            buckets[zlib.crc32(level.encode()) % len(buckets)][level] = code
    bucket_id = (crc32(named(column).cast("binary")) % len(buckets)).cast("int")
    bucket_levels = literal_array(
        [list(bucket) for bucket in buckets], "array<array<string>>"
    )
    bucket_codes = literal_array(
        [[0, *bucket.values()] for bucket in buckets], "array<array<int>>"
    )
    index_in_bucket = array_position(get(bucket_levels, bucket_id), named(column)).cast(
        "int"
    )
    null_code = lit(levels.index(None) + 1 if None in levels else 0)
    return coalesce(get(get(bucket_codes, bucket_id), index_in_bucket), null_code)


def numeric_feature(
    column: str, fill_value: float | None = None, n_rows: int | None = None
) -> Feature:
    """Create a numeric feature named after its source column."""
    return Feature(column, column, NUMBER, fill_value, n_rows=n_rows)


def count_levels(frame: DataFrame, columns: Sequence[str]) -> dict[str, LevelCounts]:
    """Count the rows per distinct level of the string columns to be one-hot encoded.

    Levels are sorted in code-point order, with null last if present.
    """
    level_counts = {name: {} for name in columns}
    if not columns:
        return level_counts
    counts_df = (
        stack(frame, [named(name) for name in columns])
        .groupBy("position", "value")
        .count()
    )
    rows = counts_df.collect()
    for position, level, n in sorted(
        rows, key=lambda row: (row.value is None, row.value or "")
    ):
        level_counts[columns[position]][level] = n
    return level_counts


def build_indicator_features(
    column: str, counts: LevelCounts, *, null_level: bool = False, prefix: bool = True
) -> list[Feature]:
    """Build one indicator per level, named ``<column>_<level>``, or ``<level>`` without a prefix.

    Nulls encode as all zeros unless ``null_level`` gives them their own indicator.
    """
    features = []
    for level, n in counts.items():
        if level is not None or null_level:
            label = _NULL_LEVEL_NAME if level is None else level
            name = f"{column}_{label}" if prefix else label
            features.append(Feature(name, column, INDICATOR, levels=(level,), n_rows=n))
    return features


def one_hot_encode_columns(
    frame: DataFrame, columns: Sequence[str], prefix: bool = True
) -> DataFrame:
    """Replace string columns with one 0/1 column per level. Nulls encode as all zeros.

    Spark column names are case-insensitive, so colliding names are numbered in level order.
    """
    passthrough_cols = [name for name in frame.columns if name not in columns]
    features = [
        feature
        for column, counts in count_levels(frame, columns).items()
        for feature in build_indicator_features(column, counts, prefix=prefix)
    ]
    names = deduplicate_column_names(
        [feature.name for feature in features], taken=passthrough_cols
    )
    dummies = [
        feature.column().cast("int").alias(name)
        for feature, name in zip(features, names)
    ]
    return frame.select(*map(named, passthrough_cols), *dummies)


def fit_ordinal(frame: DataFrame, column: str) -> FeatureLayout:
    """Fit an ordinal encoding for a string column, in code-point order with null last."""
    level, n = col("level"), col("n")
    counts_df = frame.groupBy(named(column).alias("level")).agg(count("*").alias("n"))
    head_counts = dict(
        counts_df.orderBy(level.asc_nulls_last()).take(INLINE_LEVELS + 1)
    )
    if 0 < len(head_counts) <= INLINE_LEVELS:
        n_rows = sum(head_counts.values()) - head_counts.get(None, 0)
        return FeatureLayout(
            (
                Feature(
                    column, column, ORDINAL, levels=tuple(head_counts), n_rows=n_rows
                ),
            )
        )
    codes_df = add_row_numbers(counts_df, [level.asc_nulls_last()], "code")
    (n_rows,) = codes_df.filter(level.isNotNull()).agg(zeroifnull(F.sum(n))).first()
    return FeatureLayout(
        (Feature(column, column, ORDINAL, n_rows=n_rows),), {column: codes_df}
    )


def fit_layout_by_type(
    frame: DataFrame, exclude: Collection[str] = (), ordinal: Collection[str] = ()
) -> FeatureLayout:
    """Fit an encoding for every numeric and string column that is not excluded.

    Mean-imputed numeric columns and the ``ordinal`` string columns come first, in schema order.
    Numeric columns with only missing values are dropped. The remaining string columns follow,
    one-hot encoded with null as its own level.
    """
    categorical_cols = text_columns(frame, exclude)
    ordinal_cols = [name for name in categorical_cols if name in ordinal]
    means, level_counts, *ordinal_layouts = run_concurrently(
        frame.sparkSession,
        lambda: column_means(frame, numeric_columns(frame, exclude)),
        lambda: count_levels(
            frame, [name for name in categorical_cols if name not in ordinal]
        ),
        *[partial(fit_ordinal, frame, name) for name in ordinal_cols],
    )
    scalar_features = []
    indicator_features = []
    codes = {}
    for name in frame.columns:
        if name in means and means[name].n:
            scalar_features.append(numeric_feature(name, *means[name]))
        elif name in ordinal_cols:
            scalar_features += ordinal_layouts[ordinal_cols.index(name)].features
            codes |= ordinal_layouts[ordinal_cols.index(name)].codes
        elif name in level_counts:
            indicator_features += build_indicator_features(
                name, level_counts[name], null_level=True
            )
    return FeatureLayout((*scalar_features, *indicator_features), codes)


def sort_levels_by_frequency(counts: LevelCounts) -> list[str]:
    """Sort levels by descending frequency, breaking ties in code-point order."""
    return sorted(counts, key=lambda level: (-counts[level], level))


def one_hot(index: Column, width: int) -> Column:
    """Build an ``array<double>`` of ``width`` zeros with a 1 at ``index``, or all zeros for -1."""
    template = literal_array(
        [0.0] * (width - 1) + [1.0] + [0.0] * width, "array<double>"
    )
    return F.slice(template, width - index, width)
