"""DuckDB reference queries for the exact results of the review and catalogue jobs.

The queries read the input tables as views. They are used only by tests, which compare the job
output against them.
"""

_VOTES = r"' *\[ *([0-9]+) *, *([0-9]+) *\] *'"
_FIELD = '("(?:[^"]|"")*"|[^,"]*)'
_DECIMAL = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_HEADER = "'reviewerID,asin,reviewerName,helpful,reviewText,overall,summary,unixReviewTime,reviewTime'"

EXPORT_TABLES = f"""
export_lines AS (
    SELECT file_name, line_text, regexp_full_match(line_text, '{_FIELD}(,{_FIELD}){{8}}') AS is_ok
    FROM review_csv WHERE line_text NOT IN ('', {_HEADER})
),
export_fields AS (
    SELECT file_name, list_transform(
        regexp_extract_all(line_text || ',', '{_FIELD},', 1),
        lambda f: nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
    ) AS f
    FROM export_lines WHERE is_ok
),
exported AS (
    SELECT file_name, f[1] AS reviewer_id, f[2] AS asin, f[3] AS reviewer_name, f[4] AS helpful,
           f[5] AS review_text,
           CASE WHEN regexp_full_match(f[6], {_DECIMAL}) AND isfinite(try_cast(f[6] AS DOUBLE))
                THEN try_cast(f[6] AS DOUBLE) END AS overall,
           f[7] AS summary,
           CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+')
                THEN try_cast(f[8] AS BIGINT) END AS unix_review_time,
           f[9] AS review_time
    FROM export_fields
)"""


def _parsed_reviews_cte(reviews: str) -> str:
    return f"""
parsed AS (
    SELECT reviewer_id, asin, unix_review_time, if(isnan(overall), NULL, overall) AS rating,
           CASE WHEN is_pair AND b IS NOT NULL THEN a END AS helpful_votes,
           CASE WHEN is_pair AND a IS NOT NULL THEN b END AS total_votes,
           try_cast(regexp_extract(review_time, '[0-9]{{4}}$') AS BIGINT) AS review_year
    FROM (SELECT *, regexp_full_match(helpful, {_VOTES}) AS is_pair,
                 try_cast(regexp_extract(helpful, {_VOTES}, 1) AS BIGINT) AS a,
                 try_cast(regexp_extract(helpful, {_VOTES}, 2) AS BIGINT) AS b
          FROM {reviews})
)"""


def _profiles_sql(*extra_aggs: str) -> str:
    return f"""
SELECT reviewer_id, count(*) AS number_products_rated, avg(rating) AS avg_ratings,
       min(review_year) AS reviewing_since, sum(helpful_votes)::BIGINT AS helpful_votes,
       {", ".join(["sum(total_votes)::BIGINT AS total_votes", *extra_aggs])}
FROM parsed WHERE reviewer_id IS NOT NULL GROUP BY reviewer_id"""


def _summary_sql(*measures: str) -> str:
    return "count(*) AS count_total, " + ", ".join(
        f"avg({name}) AS mean_{name}, var_samp({name}) AS variance_{name}, "
        f"count(*) - count({name}) AS numNulls_{name}"
        for name in measures
    )


_CATALOGUE = """
flat AS (
    SELECT asin, title, if(isnan(price), NULL, price) AS price,
           nullif(categories[1][1], '') AS category,
           map_keys(sales_rank)[1] AS bestSalesCategory, map_values(sales_rank)[1] AS bestSalesRank,
           related['also_viewed'] AS targets
    FROM products
),
ratings AS (SELECT asin, overall FROM reviews WHERE NOT isnan(overall)),
rated AS (
    SELECT flat.*, meanRating, countRating
    FROM flat LEFT JOIN (
        SELECT asin, avg(overall) AS meanRating, count(*) AS countRating FROM ratings GROUP BY asin
    ) USING (asin)
),
links AS (SELECT asin, unnest(targets) AS target FROM flat),
linked AS (
    SELECT asin, meanPriceAlsoViewed, len(targets)::INT AS countAlsoViewed
    FROM flat LEFT JOIN (
        SELECT links.asin, avg(price) AS meanPriceAlsoViewed
        FROM links JOIN flat ON flat.asin = target GROUP BY links.asin
    ) USING (asin)
)"""

REVIEW_CSV_LOAD = f"""
WITH {EXPORT_TABLES}
SELECT * FROM exported
UNION ALL BY NAME
SELECT file_name, line_text AS rejected_line FROM export_lines WHERE NOT is_ok"""

REVIEW_CSV_COLUMN_TYPES = f"""
WITH {EXPORT_TABLES},
classed AS (
    SELECT place, CASE WHEN field IS NULL THEN 'empty'
                       WHEN regexp_full_match(field, '[+-]?[0-9]{{1,18}}') THEN 'integer'
                       WHEN regexp_full_match(field, {_DECIMAL}) THEN 'decimal'
                       ELSE 'other' END AS kind
    FROM (SELECT unnest(f) AS field, generate_subscripts(f, 1) AS place FROM export_fields)
)
SELECT (place - 1)::INT AS position, string_split({_HEADER}, ',')[place] AS column_name,
       count(*) FILTER (kind = 'empty') AS n_empty,
       count(*) FILTER (kind = 'integer') AS n_integer,
       count(*) FILTER (kind = 'decimal') AS n_decimal,
       count(*) FILTER (kind = 'other') AS n_other,
       CASE WHEN n_other > 0 OR n_empty = count(*) THEN 'string'
            WHEN n_decimal > 0 THEN 'double' ELSE 'bigint' END AS inferred_type
FROM classed GROUP BY place"""

REVIEW_VOTES_AND_YEARS = f"""
WITH {_parsed_reviews_cte("reviews")}
SELECT reviewer_id, asin, helpful_votes, total_votes, review_year FROM parsed"""

REVIEWER_PROFILES = f"WITH {_parsed_reviews_cte('reviews')} {_profiles_sql()}"

_MERGE_ACTION = """
CASE count(*) FILTER (unix_review_time < 1704067200)
     WHEN 0 THEN 'inserted' WHEN count(*) THEN 'kept' ELSE 'updated' END AS merge_action"""

REVIEWER_PROFILES_MERGE = (
    f"WITH {_parsed_reviews_cte('reviews')} {_profiles_sql(_MERGE_ACTION)}"
)

PRODUCT_RATINGS = f"WITH {_CATALOGUE} SELECT asin, meanRating, countRating FROM rated"

PRODUCT_RATING_REPORT = f"""
WITH {_CATALOGUE} SELECT {_summary_sql("meanRating", "countRating")} FROM rated"""

PRODUCT_CATEGORY_AND_RANK = f"""
WITH {_CATALOGUE} SELECT asin, category, bestSalesCategory, bestSalesRank FROM flat"""

CATEGORY_RANK_REPORT = f"""
WITH {_CATALOGUE}
SELECT count(*) AS count_total, avg(bestSalesRank) AS mean_bestSalesRank,
       var_samp(bestSalesRank) AS variance_bestSalesRank,
       count(*) - count(category) AS numNulls_category,
       count(DISTINCT category) AS countDistinct_category,
       count(*) - count(bestSalesCategory) AS numNulls_bestSalesCategory,
       count(DISTINCT bestSalesCategory) AS countDistinct_bestSalesCategory
FROM flat"""

ALSO_VIEWED_LINKS = f"""
WITH {_CATALOGUE}
SELECT source.asin, target AS viewed_asin, viewed.asin IS NOT NULL AS is_known,
       viewed.price AS viewed_price
FROM flat AS source
LEFT JOIN links ON links.asin = source.asin
LEFT JOIN flat AS viewed ON viewed.asin = target"""

ALSO_VIEWED_PRICES = f"WITH {_CATALOGUE} SELECT * FROM linked"

ALSO_VIEWED_PRICE_REPORT = f"""
WITH {_CATALOGUE} SELECT {_summary_sql("meanPriceAlsoViewed", "countAlsoViewed")} FROM linked"""

ALSO_VIEWED_PRICE_FILL = f"""
WITH RECURSIVE {_CATALOGUE},
priced (asin, price, step) USING KEY (asin) AS (
    SELECT asin, price, 0 FROM flat WHERE price IS NOT NULL
    UNION ALL
    SELECT links.asin, avg(priced.price), max(priced.step) + 1
    FROM links JOIN priced ON priced.asin = links.target
    WHERE links.asin NOT IN (SELECT asin FROM recurring.priced)
    GROUP BY links.asin
)
SELECT asin, coalesce(priced.price, (SELECT avg(price) FROM flat)) AS filled_price,
       step AS fill_round
FROM flat LEFT JOIN priced USING (asin)"""

PRODUCT_FEATURE_TABLE = f"""
WITH {_CATALOGUE}
SELECT asin, category, bestSalesCategory, bestSalesRank, meanRating, countRating,
       meanPriceAlsoViewed, countAlsoViewed,
       coalesce(price, avg(price) OVER ()) AS meanImputedPrice,
       coalesce(title, 'unknown') AS unknownImputedTitle
FROM rated JOIN linked USING (asin)"""

CATEGORY_OVERVIEW = f"""
WITH {_CATALOGUE},
listed AS (
    SELECT category, count(*) AS n_products, count(*) - count(price) AS n_unpriced,
           avg(price) AS mean_price, var_samp(price) AS variance_price,
           avg(bestSalesRank) AS mean_sales_rank
    FROM flat GROUP BY category
),
reviewed AS (
    SELECT category, count(*) AS n, avg(overall) AS mean_rating
    FROM ratings JOIN flat USING (asin) GROUP BY category
)
SELECT listed.*, coalesce(n, 0) AS n_ratings, mean_rating
FROM listed LEFT JOIN reviewed ON listed.category IS NOT DISTINCT FROM reviewed.category"""

CATEGORY_TOP_PRODUCTS = f"""
WITH {_CATALOGUE}
SELECT category,
       row_number() OVER (
           PARTITION BY category ORDER BY countRating DESC, meanRating DESC, asin
       )::INT AS place,
       asin, countRating, meanRating
FROM rated WHERE category IS NOT NULL AND countRating > 0 QUALIFY place <= 10"""

CATEGORY_REVIEW_TRENDS = f"""
WITH {_CATALOGUE}, {_parsed_reviews_cte("reviews")}
SELECT category, review_year, count(*) AS n_reviews, avg(rating) AS mean_rating,
       sum(helpful_votes) / nullif(sum(total_votes), 0) AS helpful_share
FROM parsed JOIN flat USING (asin)
WHERE category IS NOT NULL AND review_year IS NOT NULL GROUP BY ALL"""

CATALOG_VALIDATION = f"""
WITH {_CATALOGUE}, {_parsed_reviews_cte("reviews")},
of_reviews AS (
    SELECT count(*) AS n_checked, count(*) - count(reviewer_id) AS no_reviewer,
           count(*) - count(*) FILTER (asin IN (SELECT asin FROM products)) AS unknown_product,
           count(*) - count(rating) AS no_rating, count(*) - count(total_votes) AS bad_votes,
           count(*) - count(review_year) AS bad_year,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews)) AS repeated_review
    FROM parsed
),
numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id, count(*) OVER (PARTITION BY asin) AS copies FROM flat
),
of_products AS (
    SELECT count(*) AS n_checked, count(*) FILTER (asin IS NULL OR copies > 1) AS bad_key,
           count(*) - count(category) AS no_category, count(*) - count(price) AS no_price,
           count(*) - count(title) AS no_title,
           (SELECT count(DISTINCT id) FROM (SELECT id, unnest(targets) AS target FROM numbered)
            ANTI JOIN products ON products.asin = target) AS dangling_link
    FROM numbered
)
SELECT rule, n_checked, n_failed
FROM of_reviews UNPIVOT (n_failed FOR rule IN (COLUMNS(* EXCLUDE n_checked)))
UNION ALL
SELECT rule, n_checked, n_failed
FROM of_products UNPIVOT (n_failed FOR rule IN (COLUMNS(* EXCLUDE n_checked)))"""

TITLE_TOKENS = (
    "SELECT asin, string_split(lower(title), ' ') AS titleArray FROM prepared_products"
)

TITLE_VOCABULARY = f"""
SELECT word, count(*) AS occurrences
FROM (SELECT unnest(titleArray) AS word FROM ({TITLE_TOKENS}))
GROUP BY word HAVING count(*) >= 100"""

RATING_FEATURE_MEANS = """
SELECT data_set, (place - 1)::INT AS position, count(*) AS n, avg(entry) AS mean,
       var_samp(entry) AS variance
FROM (
    SELECT data_set, unnest(features) AS entry, generate_subscripts(features, 1) AS place
    FROM (SELECT 'train' AS data_set, features FROM rating_train
          UNION ALL SELECT 'test', features FROM rating_test)
)
GROUP BY data_set, place"""
