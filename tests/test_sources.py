"""Tests for reading input sources and writing results."""

import bz2
import csv
import gzip
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.ml.feature import Binarizer
from pyspark.sql.functions import col, isnan, lit, raise_error, when

from shelfscore import jobs
from shelfscore.errors import DataError
from shelfscore.plans.catalog import sql
from shelfscore.session import shared_folder, create_local_frame
from shelfscore.sources.headed_csv import read_first_lines
from shelfscore.sources.keyed_table import KeyedTable
from shelfscore.sources.results import ResultFolder
from shelfscore.sources.review_export import HEADER, HEADER_FIELDS
from shelfscore.sources.tables import read_table
from shelfscore.streaming.sql import REVIEW_CSV_INGEST_STREAM
from tests.support import (
    assert_matches_sql,
    read_pandas,
    read_rows,
    read_saved_record,
    write_table,
)


def make_failing_frame(spark):
    """Return a DataFrame whose last partition raises an error when evaluated."""
    value = when(col("id") < 7, col("id")).otherwise(raise_error("executor lost"))
    return spark.range(8, numPartitions=8).select(
        col("id").alias("k"), value.alias("v")
    )


@pytest.mark.parametrize(
    ("alter", "message"),
    [
        (lambda df: df.drop("price"), "price must be double but is missing"),
        (
            lambda df: df.withColumn("price", lit("9")),
            "price must be double but is string",
        ),
    ],
)
def test_read_table_rejects_schema_mismatch(spark, small, out, alter, message):
    alter(read_table(spark, small, "products")).write.parquet(out)
    with pytest.raises(DataError, match=message):
        read_table(spark, {"products": out}, "products")


def test_jobs_accept_batch_and_streaming_dataframes(spark, small, out):
    products, reviews = (
        read_table(spark, small, table) for table in ("products", "reviews")
    )
    reviews.write.json(out)
    reviews_stream = spark.readStream.schema(reviews.schema).json(out)
    for job, source in (
        (jobs.product_ratings, reviews),
        (jobs.product_ratings_stream, reviews_stream),
    ):
        inputs = {
            "products": products.withColumn("meanRating", lit(0)),
            "reviews": source,
        }
        assert_matches_sql(job(spark, inputs), sql.PRODUCT_RATINGS, small)
    csv_inputs = {"review_csv": spark.read.parquet(f"{small}/review_csv.parquet")}
    assert_matches_sql(
        jobs.review_csv_load(spark, csv_inputs), sql.REVIEW_CSV_LOAD, small
    )
    with pytest.raises(DataError, match="price must be double but is missing"):
        jobs.products_imputed(spark, {"products": products.drop("price")})


def test_extra_account_columns_are_preserved_and_encoded_by_type(
    spark, small, tmp_path, out
):
    inputs = {"credit_accounts": str(tmp_path / "wider")}
    extra_columns = {
        "cards.open": (col("row_id") % 2).cast("tinyint"),
        "tier": lit("gold"),
    }
    read_table(spark, small, "credit_accounts").withColumns(
        extra_columns
    ).write.parquet(*inputs.values())

    column_stats = jobs.credit_accounts_load(spark, inputs, out).collect()
    report = {row.column_name: row for row in column_stats}
    assert (report["cards.open"].n_distinct, report["tier"].kind) == (2, "text")
    saved_df = spark.read.parquet(f"{out}/clean_credit_accounts")
    assert (
        saved_df.columns[-2:] == list(extra_columns)
        and saved_df.where(isnan("bad_balance")).isEmpty()
    )
    jobs.credit_all_features(spark, inputs, out)
    names = [
        entry["name"]
        for entry in read_saved_record(out, "credit_all_features_layout")["features"]
    ]
    assert "cards.open" in names and names[-1] == "tier_gold"


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.product_ratings, "products"),
        (jobs.product_rating_report, "products"),
        (jobs.also_viewed_links, "products"),
        (jobs.also_viewed_price_report, "products"),
        (jobs.also_viewed_price_fill, "products"),
        (jobs.product_feature_table, "products"),
        (jobs.review_rating_model, "products"),
        (jobs.credit_accounts_load, "credit_accounts"),
    ],
)
def test_duplicate_key_fails_job_before_writing(
    spark, small, tmp_path, out, job, table
):
    rows = read_rows(small, table)
    write_table(tmp_path, "reviews", [], small)
    with pytest.raises(DataError, match="repeated"):
        job(spark, write_table(tmp_path, table, rows + rows[:1], small))
    assert not Path(
        ResultFolder.of(spark, str(tmp_path)).root.removeprefix("file:")
    ).exists()


def test_validation_counts_invalid_keys_without_raising(spark, small, tmp_path):
    products = read_rows(small, "products")
    duplicates = [
        {**row, "related": [("also_viewed", ["gone"])]} for row in products[:9]
    ] * 2
    write_table(
        tmp_path,
        "products",
        products + duplicates + [{**duplicates[0], "asin": None}] * 2,
        small,
    )
    input_dir = write_table(tmp_path, "reviews", read_rows(small, "reviews"), small)
    result = jobs.catalog_validation(spark, input_dir)
    assert_matches_sql(result, sql.CATALOG_VALIDATION, input_dir)
    assert result.where("rule = 'bad_key'").first().n_failed == 29


def test_review_export_loads_from_csv_files(spark, medium, tmp_path):
    lines = read_pandas(medium, "review_csv").sort_values("line_id")
    lines["file_name"] = "50% a+b " + lines.file_name
    table_dir = write_table(
        tmp_path / "table", "review_csv", lines.to_dict("records"), medium
    )
    csv_dir = tmp_path / "files" / "review_csv"
    csv_dir.mkdir(parents=True)
    for (name, file_lines), line_end in zip(
        lines.groupby("file_name"), ["\n", "\r\n"], strict=True
    ):
        (csv_dir / name).write_bytes(
            (line_end.join(file_lines.line_text) + line_end).encode()
        )

    for inputs in (str(csv_dir.parent), {"review_csv": f"{csv_dir}/*.csv"}):
        assert_matches_sql(
            jobs.review_csv_load(spark, inputs), sql.REVIEW_CSV_LOAD, table_dir
        )
    ingested = jobs.review_csv_ingest_stream(spark, str(csv_dir.parent))
    assert_matches_sql(ingested, REVIEW_CSV_INGEST_STREAM, table_dir)


def test_rejects_csv_with_unexpected_header(spark, tmp_path):
    (tmp_path / "other.csv").write_text("id,stars\n1,5\n")
    with pytest.raises(DataError, match="header"):
        jobs.review_csv_load(spark, {"review_csv": str(tmp_path / "other.csv")})


def test_validates_header_of_every_file(spark, tmp_path):
    (tmp_path / "large.csv").write_text(f"{HEADER}\n" + "a,b,c,d,e,5,g,1,i\n" * 100)
    (tmp_path / "small.csv").write_text(
        ",".join(HEADER_FIELDS[::-1]) + "\ni,1,g,5,e,d,c,b,a\n"
    )
    for job in (jobs.review_csv_load, jobs.review_csv_ingest_stream):
        with pytest.raises(DataError, match="small.csv must start with the header"):
            job(spark, {"review_csv": str(tmp_path)})


def test_load_by_header_resolves_columns_per_file(spark, tmp_path):
    text = ' a,"b"\\\r\nc\nd\re '
    review = dict(
        zip(HEADER_FIELDS, ["#r", "A", "", "[1, 2]", text, "five", "é", "12", "x\n"])
    )
    layouts = {
        "a [1]*.csv": (HEADER_FIELDS, "\n"),
        "50% b+c.csv": (("extra", *HEADER_FIELDS[::-1], "ASIN"), "\r\n"),
    }
    for name, (fields, line_end) in layouts.items():
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as file:
            writer = csv.DictWriter(
                file, fields, restval="more", lineterminator=line_end
            )
            writer.writeheader()
            writer.writerows([review] * 2)
    loaded = jobs.review_csv_load_by_header(spark, {"review_csv": str(tmp_path)})
    expected_values = "#r", "A", None, "[1, 2]", text, None, "é", 12, "x\n"
    assert sorted(loaded.collect()) == sorted(
        [(",".join(f), *expected_values) for f, _ in layouts.values()] * 2
    )


def test_load_by_header_reads_each_record_once(spark, tmp_path, stages_of):
    for name, fields in (("a.csv", HEADER_FIELDS), ("b.csv", HEADER_FIELDS[::-1])):
        (tmp_path / name).write_text(
            ",".join(fields) + "\n" + "1,2,3,4,5,6,7,8,9\n" * 500
        )
    stages = stages_of(
        lambda: jobs.review_csv_load_by_header(spark, {"review_csv": str(tmp_path)})
    )
    n_records, n_files = 1_000, 2
    assert sum(stage.inputRecords() for stage in stages) == n_records + n_files
    assert not any(stage.shuffleWriteBytes() for stage in stages)


def test_load_by_header_keeps_empty_and_duplicate_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{HEADER}\n" + ",,,,,,,,\n\nr,,,,,4,,,\n" * 2)
    (tmp_path / "header_only.csv").write_text(HEADER)
    (tmp_path / "empty.csv").touch()
    loaded = jobs.review_csv_load_by_header(spark, {"review_csv": str(tmp_path)})
    rows = (
        loaded.select("reviewer_id", "asin", "overall").orderBy("reviewer_id").collect()
    )
    assert rows == [(None, None, None)] * 2 + [("r", None, 4.0)] * 2


@pytest.mark.parametrize(
    ("line_end", "with_returns"),
    [(None, {"crlf": "a", "cr": "a"}), ("\n", {"crlf": "a\r", "cr": "a\rb"})],
)
def test_read_first_lines_handles_edge_cases(spark, tmp_path, line_end, with_returns):
    contents = {
        "crlf": b"a\r\nb",
        "cr": b"a\rb",
        "marked": "\ufeffé\nb".encode(),
        "blank": b"\nb",
        "long": b"a" * 200_000 + b"\nb",
        "a.gz": gzip.compress(b"a\nb"),
        "a.bz2": bz2.compress(b"a\nb"),
        "empty": b"",
        "empty.gz": gzip.compress(b""),
        "mark_only": "\ufeff".encode(),
        "_metadata": b"a",
        ".hidden": b"a",
    }
    (tmp_path / "day=1").mkdir()
    (tmp_path / "beside_the_partitions").write_text("a")
    for name, content in contents.items():
        (tmp_path / "day=1" / name).write_bytes(content)
    first_lines = read_first_lines(spark, str(tmp_path), line_end).collect()
    expected = {
        "marked": "é",
        "blank": "",
        "long": "a" * 200_000,
        "a.gz": "a",
        "a.bz2": "a",
    }
    assert {
        Path(path).name: line for path, line in first_lines
    } == expected | with_returns


@pytest.mark.parametrize(("size", "rows_per_file"), [(100, 3), (2**22, 1)])
def test_read_first_lines_fully_scans_many_files_only_if_small(
    spark, tmp_path, stages_of, size, rows_per_file
):
    for i in range(40):
        with open(tmp_path / f"{i}.csv", "w") as file:
            file.write(f"{i}\nb\nc")
            file.truncate(size)
    first_lines = []
    stages = stages_of(
        lambda: first_lines.extend(read_first_lines(spark, str(tmp_path)).collect())
    )
    assert sorted(int(row.line) for row in first_lines) == list(range(40))
    assert sum(stage.inputRecords() for stage in stages) == 40 * rows_per_file


def test_corrupt_file_is_skipped_only_with_ignore_corrupt_files(
    spark, tmp_path, configure
):
    # Simulate a corrupt file by writing plain text with a .gz extension.
    (tmp_path / "damaged.csv.gz").write_text("not compressed")
    (tmp_path / "sound.csv").write_text("a\nb")
    with pytest.raises(Exception, match="FAILED_READ_FILE.*damaged.csv.gz"):
        read_first_lines(spark, str(tmp_path)).collect()
    configure({"spark.sql.files.ignoreCorruptFiles": "true"})
    assert [row.line for row in read_first_lines(spark, str(tmp_path)).collect()] == [
        "a"
    ]


@pytest.mark.parametrize(
    ("header", "times"), [(f"{HEADER},asin", 2), (HEADER.replace("asin", "Asin"), 0)]
)
def test_load_by_header_rejects_duplicate_or_missing_columns(
    spark, tmp_path, header, times
):
    (tmp_path / "good.csv").write_text(f"{HEADER}\n")
    (tmp_path / "bad.csv").write_text(f"{header}\n")
    with pytest.raises(DataError, match=f"bad.csv has asin {times} times"):
        jobs.review_csv_load_by_header(spark, {"review_csv": str(tmp_path)})


@pytest.mark.parametrize(
    "job",
    [jobs.product_rating_report, jobs.review_csv_load, jobs.review_csv_load_by_header],
)
def test_batch_job_fails_on_empty_input_directory(spark, small, tmp_path, job):
    inputs = {
        "products": f"{small}/products.parquet",
        "reviews": tmp_path,
        "review_csv": tmp_path,
    }
    with pytest.raises(DataError, match="there is no .* file"):
        job(spark, inputs)


def test_income_order_is_sorted_across_part_files(spark, medium, out, as_on_a_cluster):
    n_rows = jobs.credit_income_order(spark, medium, out).count()
    parts = sorted(Path(out, "credit_income_order").glob("part-*"))
    assert len(parts) > 1
    assert [
        p for part in parts for p in pq.read_table(part)["place"].to_pylist()
    ] == list(range(1, n_rows + 1))


def test_overwrite_replaces_only_the_target_result(spark, out):
    results = ResultFolder(spark, out)
    results.write_document("neighbour", {"kept": None})
    results.write_table("rows", spark.range(5))
    assert results.write_table("rows", spark.range(2)).count() == 2
    results.write_record("record", spark.range(1, 2))
    results.write_record("record", spark.range(7, 8))
    assert read_saved_record(out, "record") == {"id": 7}
    assert results.read_document("neighbour") == {"kept": None}


@pytest.mark.parametrize(
    "existing", ["rows", "rows/notes.txt", "rows/data/a", "rows/_draft"]
)
def test_refuses_to_overwrite_non_result_files(spark, out, existing):
    Path(out, existing).parent.mkdir(parents=True)
    Path(out, existing).write_text("mine")
    with pytest.raises(FileExistsError):
        ResultFolder(spark, out).write_table("rows", spark.range(1))
    with pytest.raises(FileExistsError):
        ResultFolder(spark, out).write_model("rows", Binarizer())
    assert Path(out, existing).read_text() == "mine"


@pytest.mark.parametrize("name", ["", ".", "..", "a/b", "/a", "*"])
def test_rejects_unsafe_result_names(spark, out, name):
    with pytest.raises(ValueError, match="plain folder name"):
        ResultFolder(spark, out).write_table(name, spark.range(1))


def test_failed_write_is_not_marked_finished(spark, out):
    results = ResultFolder(spark, out)
    with pytest.raises(PySparkException, match="executor lost"):
        results.write_table("rows", make_failing_frame(spark))
    assert not results.is_finished("rows")


def test_default_result_folders_are_under_shared_folder(spark):
    default_folder = ResultFolder.of(spark, "somewhere")
    assert (
        default_folder
        == ResultFolder.of(spark, "somewhere")
        != ResultFolder.of(spark, "elsewhere")
    )
    assert ResultFolder.for_run(spark) != ResultFolder.for_run(spark)
    assert default_folder.root.startswith(shared_folder(spark))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///work/"}
    )
    assert shared_folder(configured_session) == "hdfs:///work"


def test_keyed_table_upsert_is_idempotent_and_atomic(spark, out):
    table = KeyedTable(spark, out, "k bigint, v bigint", ("k",), snapshot_every=3)
    expected = {}
    assert table.read().isEmpty()
    for batch in range(5):
        changes = {key: batch for key in range(batch, batch + 3)}
        assert table.upsert(
            create_local_frame(spark, changes.items(), table.schema), f"day_{batch}"
        )
        assert not table.upsert(
            create_local_frame(spark, [(0, -1)], table.schema), "day_0"
        )
        if batch % 2 == 0:
            with pytest.raises(PySparkException, match="executor lost"):
                table.upsert(make_failing_frame(spark), f"day_{batch + 1}")
        expected |= changes
        assert sorted(table.read().collect()) == sorted(expected.items())
