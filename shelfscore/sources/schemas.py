"""Required columns and data types for each input table."""

from pyspark.sql.types import StructType

_RATING_EXAMPLES = {
    "row_id": "bigint",
    "features": "array<double>",
    "overall": "double",
}

_CREDIT_ATTRIBUTES = {
    "vantage3_score": "double",
    "annual_income": "double",
    "acquisition_type": "string",
    "snapshot_type": "string",
    "channel": "string",
    "state_code": "string",
    "all0000": "double",
}

DECLARED_COLUMNS: dict[str, dict[str, str]] = {
    "reviews": {
        "reviewer_id": "string",
        "asin": "string",
        "reviewer_name": "string",
        "helpful": "string",
        "review_text": "string",
        "overall": "double",
        "summary": "string",
        "unix_review_time": "bigint",
        "review_time": "string",
    },
    "review_csv": {"file_name": "string", "line_text": "string"},
    "products": {
        "asin": "string",
        "title": "string",
        "price": "double",
        "categories": "array<array<string>>",
        "sales_rank": "map<string,int>",
        "related": "map<string,array<string>>",
    },
    "prepared_products": {"asin": "string", "title": "string", "category": "string"},
    "rating_train": _RATING_EXAMPLES,
    "rating_test": _RATING_EXAMPLES,
    "credit_accounts": {
        "row_id": "bigint",
        "bad": "double",
        "bad_balance": "double",
        **_CREDIT_ATTRIBUTES,
    },
    "credit_applications": {
        "application_id": "bigint",
        "applied_at": "timestamp",
        **_CREDIT_ATTRIBUTES,
    },
    "scorecard_log": {
        "score_id": "bigint",
        "row_id": "bigint",
        "scorecard": "string",
        "probability": "double",
        "predicted_loss": "double",
        "scored_at": "timestamp",
    },
}

# These tables allow any number of extra columns, which jobs discover by data type.
OPEN_SCHEMA_TABLES = frozenset({"credit_accounts", "credit_applications"})


def declared_schema(table: str) -> StructType:
    """Return a table's declared columns as a Spark schema."""
    columns = DECLARED_COLUMNS[table]
    return StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
    )
