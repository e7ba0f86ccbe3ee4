"""DuckDB reference queries that reproduce the exact results of the credit jobs.

The queries read the input tables as views and are only used by tests to verify job output. Where a
job selects columns by data type, the SQL hard-codes those of the standard account schema.
"""

_NUMBERS = (
    "bad_balance",
    "vantage3_score",
    "annual_income",
    "all0000",
    "inquiries_6m",
    "arrears_24m",
    "months_since_arrears",
    "utilization",
    "credit_limit",
    "oldest_trade_months",
    "net_cash_flow",
    "legacy_index",
    "form_version",
)
_ORIGIN = ("acquisition_type", "snapshot_type", "channel")
_TEXTS = (*_ORIGIN, "housing_status", "employment_type", "occupation")
_SINGLE_POSITIONS = (*_NUMBERS[:3], "state_code", *_NUMBERS[3:])

_BRACKET = """
CASE WHEN annual_income <= 10000 THEN '0-10k' WHEN annual_income <= 30000 THEN '11k-30k'
     WHEN annual_income <= 60000 THEN '31k-60k' WHEN annual_income <= 100000 THEN '61k-100k'
     WHEN annual_income <= 200000 THEN '101k-200k' WHEN annual_income <= 300000 THEN '201k-300k'
     WHEN annual_income <= 1000000 THEN '301k-1M' ELSE '1.1M+' END"""


def _nan_to_null_sql(table: str, columns: tuple[str, ...]) -> str:
    replacements = ", ".join(
        f"if(isnan({name}), NULL, {name}::DOUBLE) AS {name}" for name in columns
    )
    return f"SELECT * REPLACE ({replacements}) FROM {table}"


ACCOUNT_TABLES = f"""
accounts AS ({_nan_to_null_sql("credit_accounts", ("bad", *_NUMBERS))}),
labelled AS (SELECT * FROM accounts WHERE bad IN (0, 1)),
complete AS (SELECT * FROM labelled WHERE all0000 IS NOT NULL),
relabelled AS (SELECT * REPLACE (coalesce(bad, median(bad) OVER ()) AS bad) FROM accounts),
filled AS (
    SELECT * REPLACE (
        coalesce(vantage3_score, avg(vantage3_score) OVER ()) AS vantage3_score,
        coalesce(bad_balance, avg(bad_balance) FILTER (bad = 1) OVER ()) AS bad_balance
    ), {_BRACKET} AS bracket
    FROM relabelled QUALIFY bad <> -1
),
numbers AS (
    SELECT column_name, x FROM accounts
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (bad, {", ".join(_NUMBERS)}))
),
scores AS (
    SELECT log.*, bad, bad_balance
    FROM (SELECT DISTINCT ON (score_id) * FROM scorecard_log) AS log JOIN accounts USING (row_id)
),
judged AS (
    SELECT * FROM scores
    WHERE probability BETWEEN 0 AND 1 AND NOT isnan(probability) AND bad IN (0, 1)
)"""


def _levels(table: str, column: str, with_null: bool) -> str:
    source = table if with_null else f"{table} WHERE {column} IS NOT NULL"
    return (
        f"(SELECT list(DISTINCT {column} ORDER BY {column} NULLS LAST) FROM {source})"
    )


def _indicators_sql(
    table: str, columns: tuple[str, ...], with_null: bool
) -> tuple[str, str]:
    """Build SQL expressions for the category levels of ``columns`` and their one-hot vector."""
    levels = ", ".join(
        f"{_levels(table, name, with_null)} AS {name}_levels" for name in columns
    )
    vector = " || ".join(
        f"list_transform({name}_levels, lambda level: (level IS NOT DISTINCT FROM {name})::DOUBLE)"
        for name in columns
    )
    return levels, vector


def _named_features_sql(numeric_sql: str, categorical_columns: tuple[str, ...]) -> str:
    levels, indicators = _indicators_sql("filled", categorical_columns, with_null=False)
    return f"""
WITH {ACCOUNT_TABLES}
SELECT row_id, bad, [{numeric_sql}] || {indicators} AS features FROM (SELECT *, {levels} FROM filled)"""


def _all_features_sql(keys: str, rows: str, columns: tuple[str, ...]) -> str:
    levels, indicators = _indicators_sql("complete", _TEXTS, with_null=True)
    means = ", ".join(
        f"(SELECT avg({name}) FROM complete) AS {name}_mean" for name in _NUMBERS
    )
    scalar_features = ", ".join(
        (
            "coalesce(list_position(codes, state_code), 0) - 1"
            if name == "state_code"
            else f"if({name}_mean IS NULL, NULL, coalesce({name}, {name}_mean))"
        )
        for name in columns
    )
    return f"""
SELECT {keys}, list_filter([{scalar_features}], lambda x: x IS NOT NULL) || {indicators} AS features
FROM (SELECT *, {means}, {levels}, {_levels("complete", "state_code", True)} AS codes
      FROM {rows})"""


def _layout_rows_sql(order: int, name: str) -> str:
    if name in _TEXTS:
        return f"""
SELECT {order}, {name}, '{name}_' || coalesce({name}, 'nan'), '{name}', 'indicator', NULL, count(*)
FROM complete GROUP BY {name}"""
    if name == "state_code":
        return f"""
SELECT {order}, NULL, '{name}', '{name}', 'ordinal', NULL, count({name}) FROM complete"""
    return f"""
SELECT {order}, NULL::VARCHAR, '{name}', '{name}', 'number', avg({name}), count({name})
FROM complete HAVING count({name}) > 0"""


_LAYOUT_ROWS = " UNION ALL ".join(
    _layout_rows_sql(order, name)
    for order, name in enumerate((*_SINGLE_POSITIONS, *_TEXTS))
)
_LAYOUT = f"""
SELECT (row_number() OVER (ORDER BY part, level NULLS LAST) - 1)::INT AS position,
       feature, source_column, kind, fill_value, n_rows
FROM ({_LAYOUT_ROWS}) AS entries (part, level, feature, source_column, kind, fill_value, n_rows)"""

_ENCODED = _all_features_sql("row_id, bad", "complete", _SINGLE_POSITIONS)

CREDIT_DEFAULT_FEATURES = _named_features_sql("vantage3_score, annual_income", _ORIGIN)

CREDIT_BRACKET_FEATURES = _named_features_sql(
    "bad_balance, vantage3_score, annual_income", (*_ORIGIN, "bracket")
)

CREDIT_ALL_FEATURES = f"WITH {ACCOUNT_TABLES} {_ENCODED}"

CREDIT_FEATURE_LAYOUT = f"WITH {ACCOUNT_TABLES} {_LAYOUT}"

APPLICATION_FEATURES = f"""
WITH {ACCOUNT_TABLES}, applications AS ({_nan_to_null_sql("credit_applications", _NUMBERS[1:])})
{_all_features_sql("application_id", "applications", _SINGLE_POSITIONS[1:])}"""

APPLICATION_INCOME_BRACKETS = f"""
SELECT application_id, {_BRACKET} AS income_bracket,
       coalesce(isnan(annual_income), true) AS income_missing
FROM credit_applications"""

APPLICATION_DRIFT = f"""
WITH {ACCOUNT_TABLES},
cases AS (
    SELECT *, false AS is_new FROM accounts
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM ({_nan_to_null_sql("credit_applications", _NUMBERS[1:])})
),
deciles AS (
    SELECT column_name, list_transform(range(1, 10), lambda i: xs[(len(xs) - 1) * i // 10 + 1]) AS e
    FROM (SELECT column_name, list(x ORDER BY x) FILTER (x IS NOT NULL) AS xs
          FROM numbers GROUP BY column_name)
),
binned AS (
    SELECT column_name, is_new,
           if(x IS NULL, NULL, list_transform(e, lambda edge: sign(x - edge)))::VARCHAR AS bin
    FROM cases UNPIVOT INCLUDE NULLS (x FOR column_name IN ({", ".join(_NUMBERS[1:])}))
    JOIN deciles USING (column_name)
    UNION ALL
    SELECT column_name, is_new, bin
    FROM cases UNPIVOT INCLUDE NULLS (bin FOR column_name IN (state_code, {", ".join(_TEXTS)}))
),
shares AS (
    SELECT column_name, count(*) FILTER (is_new) + 0.5::DOUBLE AS n_new,
           count(*) FILTER (NOT is_new) + 0.5::DOUBLE AS n_old,
           n_new / sum(n_new) OVER (PARTITION BY column_name) AS new_share,
           n_old / sum(n_old) OVER (PARTITION BY column_name) AS old_share
    FROM binned GROUP BY column_name, bin
)
SELECT column_name, count(*) AS n_bins,
       sum((new_share - old_share) * ln(new_share / old_share)) AS psi
FROM shares GROUP BY column_name"""

CREDIT_MUTUAL_INFORMATION = f"""
WITH {ACCOUNT_TABLES},
entries AS (
    SELECT *, min(x) OVER (PARTITION BY position) AS lo, max(x) OVER (PARTITION BY position) AS hi
    FROM (SELECT bad, unnest(features) AS x, generate_subscripts(features, 1) - 1 AS position
          FROM ({_ENCODED}))
),
cells AS (
    SELECT position, bad, count(*)::DOUBLE AS n,
           len(list_filter(range(1, 10), lambda i: x >= lo + i * ((hi - lo) / 10))) AS bin
    FROM entries GROUP BY ALL
),
terms AS (
    SELECT position, n / sum(n) OVER whole * ln(
        n * sum(n) OVER whole / sum(n) OVER (PARTITION BY position, bin)
                              / sum(n) OVER (PARTITION BY position, bad)) AS term
    FROM cells WINDOW whole AS (PARTITION BY position)
)
SELECT layout.position, feature, information,
       row_number() OVER (ORDER BY information DESC, layout.position DESC) <= 10 AS is_selected
FROM ({_LAYOUT}) AS layout
JOIN (SELECT position, round(sum(term), 12) AS information FROM terms GROUP BY position)
USING (position)"""


def _column_report_sql(name: str) -> str:
    is_text = name == "state_code" or name in _TEXTS
    is_nan = "false" if is_text else f"isnan({name}::DOUBLE)"
    return f"""
SELECT '{name}' AS column_name, '{"text" if is_text else "number"}' AS kind, count(*) AS n_rows,
       count(*) FILTER ({is_nan}) AS n_nan_replaced,
       count(*) FILTER ({name} IS NULL OR {is_nan}) AS n_null,
       count(DISTINCT {name}) FILTER (NOT {is_nan}) AS n_distinct
FROM credit_accounts"""


CREDIT_ACCOUNTS_LOAD = " UNION ALL ".join(
    _column_report_sql(name) for name in ("row_id", "bad", *_SINGLE_POSITIONS, *_TEXTS)
)

CREDIT_NUMERIC_PROFILE = f"""
WITH {ACCOUNT_TABLES}
SELECT column_name, count(x) AS count, count(*) - count(x) AS n_missing, avg(x) AS mean,
       stddev_samp(x) AS std, min(x) AS min, quantile_cont(x, 0.25) AS p25,
       quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM numbers GROUP BY column_name"""

_EDGES = """
edges AS (
    SELECT column_name,
           list_transform(range(10), lambda i: lo + i * ((hi - lo) / 10)) || [hi] AS edges
    FROM (SELECT column_name, min(x) - if(min(x) = max(x), 0.5, 0) AS lo,
                 max(x) + if(min(x) = max(x), 0.5, 0) AS hi
          FROM numbers WHERE x IS NOT NULL GROUP BY column_name)
)"""

CREDIT_HISTOGRAMS = f"""
WITH {ACCOUNT_TABLES}, {_EDGES},
bins AS (
    SELECT column_name, bin::INT AS bin, edges[bin] AS lower_edge, edges[bin + 1] AS upper_edge
    FROM (SELECT *, unnest(range(1, 11)) AS bin FROM edges)
)
SELECT column_name, bin, lower_edge, upper_edge,
       count(*) FILTER (x >= lower_edge AND (x < upper_edge OR bin = 10)) AS n
FROM bins JOIN numbers USING (column_name) GROUP BY ALL"""

CREDIT_BALANCE_BINS = f"""
WITH {ACCOUNT_TABLES}, {_EDGES}
SELECT row_id, CASE WHEN bad_balance IS NOT NULL
                    THEN len(list_filter(edges, lambda edge: edge <= bad_balance))::INT
               END AS balance_bin
FROM accounts LEFT JOIN edges ON column_name = 'bad_balance'"""

CREDIT_MEDIAN_FILL = f"""
WITH {ACCOUNT_TABLES}
SELECT row_id, coalesce(vantage3_score, median(vantage3_score) OVER ()) AS vantage3_score,
       coalesce(utilization, median(utilization) OVER ()) AS utilization,
       coalesce(credit_limit, median(credit_limit) OVER ()) AS credit_limit,
       coalesce(net_cash_flow, median(net_cash_flow) OVER ()) AS net_cash_flow
FROM accounts"""

CREDIT_RANK_CODES = f"""
WITH {ACCOUNT_TABLES}
SELECT row_id, dense_rank() OVER (ORDER BY state_code NULLS LAST) - 1 AS state_code_rank,
       dense_rank() OVER (ORDER BY annual_income NULLS LAST) - 1 AS annual_income_rank,
       dense_rank() OVER (ORDER BY bad_balance NULLS LAST) - 1 AS bad_balance_rank,
       dense_rank() OVER (ORDER BY net_cash_flow NULLS LAST) - 1 AS net_cash_flow_rank
FROM accounts"""

CREDIT_INCOME_ORDER = """
SELECT row_id, annual_income, row_number() OVER (ORDER BY annual_income DESC, row_id) AS place
FROM credit_accounts"""

CREDIT_CLASS_WEIGHTS = f"""
WITH {ACCOUNT_TABLES}
SELECT row_id, bad, if(bad = 0, 0.92, 0.08)::DOUBLE AS fixed_weight,
       count(*) OVER () / (count(DISTINCT bad) OVER () * count(*) OVER (PARTITION BY bad))
           AS balanced_weight
FROM labelled"""

CREDIT_STRATIFIED_FOLDS = f"""
WITH {ACCOUNT_TABLES}
SELECT row_id, bad, (3 * (row_number() OVER (PARTITION BY bad ORDER BY row_id) - 1)
                     // count(*) OVER (PARTITION BY bad))::INT AS fold
FROM labelled"""

INCOME_BRACKET_DEFAULT_RATES = f"""
WITH {ACCOUNT_TABLES}
SELECT {_BRACKET} AS income_bracket, count(*) AS n_accounts,
       count(*) FILTER (bad IN (0, 1)) AS n_labelled,
       avg(bad) FILTER (bad IN (0, 1)) AS default_rate, avg(vantage3_score) AS mean_score,
       avg(bad_balance) FILTER (bad = 1) AS mean_bad_balance
FROM accounts GROUP BY income_bracket"""

SCORECARD_ROC_AUC = f"""
WITH {ACCOUNT_TABLES},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY scorecard ORDER BY probability)
              + (count(*) OVER (PARTITION BY scorecard, probability) - 1) / 2 AS midrank
    FROM judged
)
SELECT scorecard, count(*) FILTER (bad = 1) AS n_positive, count(*) FILTER (bad = 0) AS n_negative,
       (avg(midrank) FILTER (bad = 1) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS auc,
       (avg((probability > 0.5)::INT) FILTER (bad = 1)
        + avg((probability <= 0.5)::INT) FILTER (bad = 0)) / 2 AS auc_hard
FROM ranked GROUP BY scorecard"""

SCORECARD_ROC_CURVE = f"""
WITH {ACCOUNT_TABLES},
steps AS (
    SELECT scorecard, probability, [count(*) FILTER (bad = 0), count(*) FILTER (bad = 1)] AS step
    FROM judged GROUP BY ALL
),
points AS (
    SELECT scorecard, sum(step[1]) OVER falling::BIGINT AS false_positives,
           sum(step[2]) OVER falling::BIGINT AS true_positives, probability AS threshold
    FROM steps WINDOW falling AS (PARTITION BY scorecard ORDER BY probability DESC)
    QUALIFY row_number() OVER falling = 1 OR lead(step) OVER falling IS DISTINCT FROM step
    UNION ALL
    SELECT DISTINCT scorecard, 0, 0, NULL FROM judged
)
SELECT *, false_positives / nullif(max(false_positives) OVER curve, 0) AS fpr,
       true_positives / nullif(max(true_positives) OVER curve, 0) AS tpr
FROM points WINDOW curve AS (PARTITION BY scorecard)"""

SCORECARD_SEPARATION = f"""
WITH {ACCOUNT_TABLES},
rates AS (
    SELECT DISTINCT scorecard, probability AS threshold,
           sum(1 - bad) OVER falling / nullif(sum(1 - bad) OVER whole, 0) AS fpr,
           sum(bad) OVER falling / nullif(sum(bad) OVER whole, 0) AS tpr,
           abs(sum(bad) OVER falling * sum(1 - bad) OVER whole
               - sum(1 - bad) OVER falling * sum(bad) OVER whole) AS gap
    FROM judged
    WINDOW whole AS (PARTITION BY scorecard), falling AS (whole ORDER BY probability DESC)
)
SELECT DISTINCT ON (scorecard) scorecard, abs(tpr - fpr) AS ks, threshold, fpr, tpr
FROM rates WHERE ks IS NOT NULL ORDER BY gap DESC, threshold DESC"""

SCORECARD_LOSS_PREVENTED = f"""
WITH {ACCOUNT_TABLES}
SELECT scorecard, cutoff, avg((probability > cutoff)::INT) AS declined_share,
       count(*) FILTER (probability > cutoff AND bad = 1) AS defaults_prevented,
       coalesce(sum(bad_balance) FILTER (probability > cutoff AND bad = 1), 0) AS loss_prevented,
       count(*) FILTER (probability > cutoff AND bad = 0) AS good_accounts_lost
FROM (SELECT *, unnest(range(1, 20)) / 20 AS cutoff
      FROM (SELECT DISTINCT ON (scorecard, row_id) * FROM judged ORDER BY probability DESC))
GROUP BY scorecard, cutoff"""

SCORECARD_CALIBRATION = f"""
WITH {ACCOUNT_TABLES}
SELECT scorecard,
       CASE WHEN probability <= 1 / 3 THEN 0 WHEN probability <= 2 / 3 THEN 1 ELSE 2 END AS bin,
       count(*) AS n, avg(bad) AS positive_rate, avg(probability) AS mean_probability
FROM judged GROUP BY ALL"""

SCORECARD_ACCURACY = f"""
WITH {ACCOUNT_TABLES}
SELECT scorecard, count(*) AS n, count(*) FILTER (probability > 0.5) AS predicted_positives,
       count(*) FILTER (probability > 0.5 AND bad = 1) AS true_positives,
       avg(((probability > 0.5) = (bad = 1))::INT) AS accuracy,
       avg((bad - probability) ** 2) AS mse
FROM judged GROUP BY scorecard"""

SCORECARD_LOSS_ERROR = f"""
WITH {ACCOUNT_TABLES}
SELECT scorecard, count(*) AS n, sum(predicted_loss) AS total_predicted_loss,
       sum(bad_balance) AS total_actual_loss, avg((bad_balance - predicted_loss) ** 2) AS mse,
       sqrt(mse) AS rmse
FROM scores WHERE NOT isnan(predicted_loss) AND bad_balance IS NOT NULL GROUP BY scorecard"""
