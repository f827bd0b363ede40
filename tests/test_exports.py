"""Tests for segments, exports, export history and delivery. All email addresses are synthetic."""

import json
import shutil
from dataclasses import asdict
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.support import NOW, days_ago, collect_sorted
from traitmill.bank import PROJECT_FOLDER
from traitmill.bank.definitions import visit_feature
from traitmill.plans.common import LOAN_EXPORT
from traitmill.project import Project
from traitmill.segments.delivery import deliver_export
from traitmill.segments.exporters import with_display_names
from traitmill.segments.exports import ExportJob, export_catalogue
from traitmill.segments.history import ExportHistory, ExportRun
from traitmill.segments.membership import select_members_by_rules
from traitmill.sources.csv_files import read_csv
from traitmill.sources.small_tables import literal_frame

LOAN = "customer_loan_interest"
MORTGAGE = "customer_mortgage_interest"


def publish_latest_features(workspace, snapshot, loan_visitor_ids):
    """Publish a latest-features table for three customers, none of whom visited a mortgage page."""
    emails = {1: "one@example.test", 2: "", 3: None}
    rows = [
        (customer, snapshot, email, int(customer in loan_visitor_ids), 0)
        for customer, email in emails.items()
    ]
    visit_count_ddl = ", ".join(
        f"{visit_feature(product, '30d')} bigint" for product in ("pujcky", "hypoteky")
    )
    schema = f"customer_id bigint, snapshot_ts timestamp, customer_email string, {visit_count_ddl}"
    workspace.store().publish_latest(literal_frame(workspace.spark, rows, schema))
    return workspace


def members(workspace):
    return collect_sorted(
        ExportHistory(workspace)
        .members_table.read()
        .select("snapshot_ts", "segment", "customer_id")
    )


def log(workspace):
    log_df = ExportHistory(workspace).log_table.read()
    return collect_sorted(
        log_df.selectExpr(
            "snapshot_ts", "segment", "member_rows", "rows_with.customer_email"
        )
    )


def test_empty_segment_keeps_row_in_csv_and_log(odd_bank):
    exported_df = ExportJob(
        publish_latest_features(odd_bank, NOW, {1, 2}), LOAN_EXPORT
    ).run()
    assert exported_df.columns == ["name", "segment", "customer_id", "customer_email"]
    assert collect_sorted(exported_df) == [
        ("Interested in loan", LOAN, 1, "one@example.test"),
        ("Interested in loan", LOAN, 2, None),
        ("Interested in mortgages", MORTGAGE, None, None),
    ]
    assert log(odd_bank) == [(NOW, LOAN, 2, 1), (NOW, MORTGAGE, 0, 0)]


def test_retry_overwrites_same_run_even_when_empty(odd_bank):
    for snapshot, visitor_ids in ((days_ago(1), {3}), (NOW, {1, 2}), (NOW, set())):
        exported_df = ExportJob(
            publish_latest_features(odd_bank, snapshot, visitor_ids),
            LOAN_EXPORT,
            destination="ad_platform",
        ).run()
    assert collect_sorted(exported_df) == []
    assert members(odd_bank) == [(days_ago(1), LOAN, 3)]
    assert [row[2] for row in log(odd_bank)] == [1, 0, 0, 0]


def test_run_is_not_logged_when_exporter_fails(odd_bank):
    def failing_exporter(audience, run, destination, path):
        raise OSError(f"cannot send {audience.columns}")

    with pytest.raises(OSError, match="'segment', 'customer_id', 'customer_email'"):
        ExportJob(
            publish_latest_features(odd_bank, NOW, {1}),
            LOAN_EXPORT,
            exporters={"csv": failing_exporter},
        ).run()
    assert not ExportHistory(odd_bank).log_table.exists()


def test_attributes_are_null_for_entity_not_selected_by_any_segment(odd_bank):
    exported_df = ExportJob(
        publish_latest_features(odd_bank, NOW, {2}),
        LOAN_EXPORT,
        destination="mailing_platform",
    ).run()
    assert collect_sorted(exported_df.select("subscriber_key", "currency")) == [
        ("", None)
    ]


@pytest.mark.parametrize(
    ("address", "destination"),
    [
        ("", None),
        ("upsell_uc_loan_interest", None),
        ("other: upsell_uc_loan_interest", None),
        (LOAN_EXPORT, "fax"),
    ],
)
def test_unknown_exports_and_destinations_are_rejected(odd_bank, address, destination):
    with pytest.raises(ValueError, match="choose from"):
        ExportJob(odd_bank, address, destination=destination)


@pytest.mark.parametrize(
    ("right", "wrong", "message"),
    [
        (
            "destinations.email_csv",
            "destinations.renamed",
            "unknown destination 'email_csv'",
        ),
        ('account = ["currency"]', 'branch = ["currency"]', "unknown entity 'branch'"),
        ('email = "customer_email"', 'email = "phone"', "does not take: phone"),
    ],
)
def test_inconsistent_project_config_is_rejected(tmp_path, right, wrong, message):
    config_path = shutil.copytree(PROJECT_FOLDER, tmp_path / "project") / "project.toml"
    config_path.write_text(config_path.read_text().replace(right, wrong))
    with pytest.raises(ValueError, match=message):
        Project.load(config_path.parent)


def test_with_display_names_matches_full_outer_join(spark):
    audience_df = literal_frame(
        spark, [("a", 1), ("a", 1), ("unnamed", 2), (None, 3)], "segment string, id int"
    )
    name_rows = [
        ("A", "a"),
        ("Again", "a"),
        ("Empty", "empty"),
        (None, "nameless"),
        ("Keyless", None),
    ]
    names_df = literal_frame(spark, name_rows, "name string, segment string")
    expected_df = audience_df.join(names_df, "segment", "full").select(
        "name", "segment", "id"
    )
    assert collect_sorted(with_display_names(audience_df, names_df)) == collect_sorted(
        expected_df
    )


def test_same_export_name_writes_separate_files_per_use_case(spark, odd_bank):
    export_rows = [("housing", "leads", "a", "A"), ("cards", "leads", "b", None)]
    exports_df = literal_frame(
        spark,
        export_rows,
        "use_case string, export_name string, segment string, segment_name string",
    )
    members_df = literal_frame(
        spark, [("a", 1), ("not exported", 2)], "segment string, customer_id bigint"
    )
    export_catalogue(
        publish_latest_features(odd_bank, NOW, ()),
        members_df,
        exports_df,
        "catalogue_csv",
        NOW,
    )

    def read_export(use_case):
        folder = (
            odd_bank.exports_folder / f"catalogue/use_case={use_case}/export_name=leads"
        )
        return read_csv(
            spark,
            folder.path,
            "name string, segment string, customer_id bigint, customer_email string",
        )

    assert collect_sorted(read_export("housing")) == [("A", "a", 1, "one@example.test")]
    assert collect_sorted(read_export("cards")) == [(None, "b", None, None)]
    assert members(odd_bank) == [(NOW, "a", 1)]
    assert log(odd_bank) == [(NOW, "a", 1, 1), (NOW, "b", 0, 0)]


def test_large_rule_table_is_evaluated_without_shuffle(spark, capsys):
    rule_rows = [(f"from {low}", "id", float(low), low + 2.0) for low in range(3_000)]
    rule_rows += [
        ("all", "id", None, float("inf")),
        ("nobody", "id", None, None),
        ("nobody", "shoe_size", None, None),
    ]
    rules_df = literal_frame(
        spark,
        rule_rows,
        "segment string, feature_name string, min_value double, max_value double",
    )
    members_df = select_members_by_rules(
        spark.range(1, 3_000, 1_500), "id", ["id"], rules_df
    )
    assert collect_sorted(members_df) == sorted(
        (name, n) for n in (1, 1_501) for name in ("all", f"from {n - 1}", f"from {n}")
    )
    members_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_failed_retry_preserves_members_from_first_attempt(odd_bank):
    job = ExportJob(publish_latest_features(odd_bank, NOW, {1}), LOAN_EXPORT)
    job.run()
    failing_df = job.members().selectExpr(
        "segment", "bigint(raise_error('cluster lost')) AS customer_id"
    )
    with pytest.raises(PySparkException, match="cluster lost"):
        ExportHistory(odd_bank).store_members([job.identity], failing_df)
    assert members(odd_bank) == [(NOW, LOAN, 1)]


def test_delivery_writes_new_manifest_only_when_rows_change(spark, tmp_path):
    run = ExportRun("upsell", "leads", NOW, {})
    rows = [
        ("leads", email)
        for email in ("a@example.test", "a@example.test", "line\nbreak", None, None)
    ]
    export_df = literal_frame(
        spark, rows, "export_title string, email string"
    ).coalesce(1)

    manifest = deliver_export(export_df, run, str(tmp_path), max_rows_per_file=2)
    (manifest_path,) = (tmp_path / manifest.export_id).glob("manifests/*.json")
    assert json.loads(manifest_path.read_text()) == asdict(manifest)
    assert (manifest.row_count, len(list(Path(manifest.folder).glob("*.csv")))) == (
        5,
        3,
    )
    assert collect_sorted(
        read_csv(spark, manifest.folder, export_df.schema)
    ) == collect_sorted(export_df)

    assert deliver_export(export_df.repartition(2), run, str(tmp_path)) == manifest
    assert deliver_export(export_df.dropna(), run, str(tmp_path)).row_count == 3
    assert deliver_export(export_df, run, str(tmp_path)).folder != manifest.folder
    assert (
        json.loads(max(manifest_path.parent.glob("*.json")).read_text())["row_count"]
        == 5
    )
    assert Path(manifest.folder).exists()


def test_delivery_with_missing_rows_writes_no_manifest(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "traitmill.segments.delivery.read_csv", lambda *args: read_csv(*args).limit(1)
    )
    with pytest.raises(OSError, match="differ"):
        deliver_export(
            spark.range(2), ExportRun("upsell", "leads", NOW, {}), str(tmp_path)
        )
    assert not list(tmp_path.rglob("*.json"))
