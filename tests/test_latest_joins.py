"""Tests that tables with one row per entity are joined without a broadcast, regardless of file size."""

from tests.support import NOW
from traitmill.bank.definitions import EMAIL, TRANSACTION_SUMS
from traitmill.features.run import run_features
from traitmill.features.store import FeatureStore
from traitmill.segments.exports import with_attributes


def test_attributes_are_joined_without_broadcast(odd_bank, capsys):
    run_features(odd_bank, timestamp=NOW, definitions=[EMAIL])
    members_df = odd_bank.read("bank_customers").select("customer_id")
    with_attributes(odd_bank, members_df, {"customer": ["customer_email"]}).explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan


def test_partial_runs_are_joined_without_broadcast(odd_bank, capsys, monkeypatch):
    original_assemble = FeatureStore._assemble

    def assemble_and_explain(*args):
        df = original_assemble(*args)
        df.explain()
        return df

    monkeypatch.setattr(FeatureStore, "_assemble", assemble_and_explain)
    for definition in (EMAIL, TRANSACTION_SUMS):
        run_features(odd_bank, timestamp=NOW, definitions=[definition])
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan
