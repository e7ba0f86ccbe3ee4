"""Tests for the multi-job entry points and the CLI."""

import json
from pathlib import Path

import pytest

from shelfscore import cli, jobs
from shelfscore.errors import DataError
from shelfscore.plans.catalog import reports
from tests import brute_force
from tests.support import read_pandas, read_saved_record


def list_file_names(base_dir, name):
    return sorted(path.name for path in Path(base_dir, name).iterdir())


def test_interrupted_catalog_run_resumes_without_rerunning_completed_jobs(
    spark, small, out, monkeypatch
):
    def fail_after_partial_write(spark, inputs, result_dir):
        Path(result_dir, "task_3").mkdir(parents=True)
        Path(result_dir, "task_3", "part-00000.json").write_text('{"count_tot')
        raise OSError("power cut")

    with monkeypatch.context() as patched, pytest.raises(OSError, match="power cut"):
        patched.setattr(reports, "also_viewed_price_report", fail_after_partial_write)
        jobs.catalog_reports_run(spark, small, out, names=["task_2", "task_3"])
    completed_files = list_file_names(out, "task_2")

    rows = sorted(jobs.catalog_reports_run(spark, small, out).collect())
    n_products, n_prepared = (
        len(read_pandas(small, t)) for t in ("products", "prepared_products")
    )
    assert list_file_names(out, "task_2") == completed_files
    assert [row.job for row in rows] == [f"task_{number}" for number in range(9)]
    assert [row.count_total for row in rows] == [
        None,
        *[n_products] * 4,
        *[n_prepared] * 2,
        None,
        None,
    ]
    assert all(
        json.loads(row.record) == read_saved_record(out, row.job) for row in rows
    )
    standalone_report = jobs.also_viewed_price_report(spark, small).first().asDict()
    assert read_saved_record(out, "task_3") == pytest.approx(standalone_report)


def test_run_validates_job_names_and_schemas_before_starting(spark, small, out):
    with pytest.raises(ValueError, match="task_9"):
        jobs.catalog_reports_run(spark, small, out, names=["task_2", "task_9"])
    inputs = dict.fromkeys(
        ["products", "reviews", "credit_accounts"], f"{small}/products.parquet"
    )
    with pytest.raises(DataError, match="overall must be double but is missing"):
        jobs.catalog_reports_run(spark, inputs, out, names=["task_2", "task_1"])
    with pytest.raises(DataError, match="bad must be double but is missing"):
        jobs.credit_study_run(spark, inputs, out)
    assert not Path(out).exists()


def test_credit_study_summarizes_all_analyses(spark, small, out):
    jobs.credit_study_run(spark, small, out, names=["credit_loss_estimate"])
    completed_files = list_file_names(out, "credit_loss_estimate")
    rows = {
        row.analysis: row for row in jobs.credit_study_run(spark, small, out).collect()
    }
    assert list_file_names(out, "credit_loss_estimate") == completed_files

    accounts = read_pandas(small, "credit_accounts")
    imputed = brute_force.impute_accounts(accounts)
    n_rows, n_named_features = brute_force.named_features(
        imputed, ["vantage3_score", "annual_income"]
    ).shape
    n_bracket_features = brute_force.bracket_features(imputed).shape[1]
    n_complete, n_all_features = brute_force.all_features(
        brute_force.filter_complete_accounts(accounts)
    ).shape
    auc_fields = ["auc", "auc_hard"]
    assert {
        name: (
            *row[1:4],
            [field for field in (*auc_fields, "mse") if row[field] is not None],
        )
        for name, row in rows.items()
    } == {
        "credit_default_risk": (
            n_rows,
            n_named_features,
            -(-n_rows // 5),
            ["auc", "mse"],
        ),
        "credit_loss_estimate": (
            n_rows,
            n_named_features + 1,
            -(-n_rows // 5),
            ["mse"],
        ),
        "credit_income_bracket_risk": (
            n_rows,
            n_bracket_features,
            -(-3 * n_rows // 10),
            auc_fields,
        ),
        "credit_selected_feature_risk": (n_rows, 10, -(-3 * n_rows // 10), auc_fields),
        "credit_feature_significance": (n_rows, 10, None, []),
        "credit_all_feature_risk": (
            n_complete,
            n_all_features,
            -(-3 * n_complete // 10),
            auc_fields,
        ),
        "credit_forest_risk": (
            n_complete,
            n_all_features,
            -(-n_complete // 5),
            auc_fields,
        ),
        "credit_forest_cross_validation": (n_complete, n_all_features, None, []),
    }
    assert all(
        json.loads(row.record) == read_saved_record(out, name)
        for name, row in rows.items()
    )


def test_cli_passes_options_and_paths(spark, small, medium, out, tmp_path):
    command = f"""
        catalog_reports_run --inputs {small} --table products {medium}/products.parquet
        --names task_0 task_2 --result-dir {out} --output {tmp_path}/rows
    """
    cli.run(spark, cli.build_parser().parse_args(command.split()))
    assert read_saved_record(out, "task_2")["count_total"] == len(
        read_pandas(medium, "products")
    )
    assert spark.read.parquet(f"{tmp_path}/rows").count() == 2


def test_every_job_has_a_command_with_help(capsys):
    parser = cli.build_parser()
    for arguments in ([], *[[name] for name in jobs.__all__]):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*arguments, "--help"])
        assert capsys.readouterr().out.startswith("usage: shelfscore")


@pytest.mark.parametrize(
    "command", ["title_tokens", "title_tokens --table titles somewhere"]
)
def test_cli_rejects_missing_or_unknown_inputs(command):
    with pytest.raises(SystemExit, match="2"):
        cli.main(command.split())
