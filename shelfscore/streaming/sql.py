"""DuckDB reference queries for the expected streaming results after all input is processed.

These run over the full tables and are used only by tests to validate the streaming jobs.
"""

from shelfscore.plans.catalog.sql import (
    EXPORT_TABLES,
    PRODUCT_RATINGS,
    REVIEWER_PROFILES,
)
from shelfscore.plans.credit.sql import ACCOUNT_TABLES

REVIEWER_PROFILES_STREAM = REVIEWER_PROFILES

PRODUCT_RATINGS_STREAM = PRODUCT_RATINGS

REVIEW_CSV_INGEST_STREAM = f"""
WITH {EXPORT_TABLES}
SELECT file_name, n_accepted, n_rejected, coalesce(n_rated, 0) AS n_rated,
       coalesce(sum_overall, 0) AS sum_overall
FROM (SELECT file_name, count(*) FILTER (is_ok) AS n_accepted,
             count(*) FILTER (NOT is_ok) AS n_rejected
      FROM export_lines GROUP BY file_name)
LEFT JOIN (SELECT file_name, count(overall) AS n_rated, sum(overall) AS sum_overall
           FROM exported GROUP BY file_name) USING (file_name)"""

SCORECARD_MONITOR_STREAM = f"""
WITH {ACCOUNT_TABLES}
SELECT scorecard, date_trunc('month', make_timestamp(epoch_us(scored_at)))::DATE AS month_start,
       count(*) AS n, avg(bad) AS positive_rate, avg(probability) AS mean_probability,
       avg((bad - probability) ** 2) AS mse
FROM judged WHERE scored_at IS NOT NULL GROUP BY ALL"""
