"""Tables that jobs write: a rerun replaces them, and a changed input gives new results."""

from __future__ import annotations

import os

import pytest

from ledgerlens.operators.bank_graph import build_edges, build_vertices
from ledgerlens.plans import bank, cases, payments
from ledgerlens.sources.files import table_roundtrip
from ledgerlens.sources.sinks import current_table, write_table

WRITTEN = [
    (payments.ledger_ingest, ["payments", "quarantine"]),
    (bank.wire_ingest, ["wires"]),
    (bank.bank_graph_build, ["vertices", "sent_to"]),
    (bank.alias_resolution, ["same_as", "sent_to"]),
    (bank.alias_rebuild, ["edges"]),
    (bank.merge_combine, ["vertices", "sent_to"]),
    (bank.merge_redirect, ["vertices", "sent_to", "same_as"]),
    (bank.bank_network_risk, ["bank_risk"]),
    (cases.case_graph_load, ["vertices", "edges", "rejected_edges"]),
]


@pytest.mark.parametrize(("job", "tables"), WRITTEN, ids=lambda x: getattr(x, "__name__", ""))
def test_second_run_replaces_tables(spark, scratch_dir, job, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    job(spark, folder, out_dir=scratch_dir)
    first = {t: current_table(spark, f"{scratch_dir}/{t}") for t in tables}
    job(spark, folder, out_dir=scratch_dir)
    for name, before in first.items():
        now = current_table(spark, f"{scratch_dir}/{name}")
        assert now.inputFiles() != before.inputFiles() or not before.count()
        assert now.exceptAll(before).isEmpty() and before.exceptAll(now).isEmpty()


def test_unfinished_version_is_not_read(spark, scratch_dir):
    table_roundtrip(spark.range(3), f"{scratch_dir}/t")
    os.makedirs(f"{scratch_dir}/t/v9-stopped")
    assert current_table(spark, f"{scratch_dir}/t").count() == 3
    assert table_roundtrip(spark.range(5), f"{scratch_dir}/t", limit=4).count() == 4
    assert current_table(spark, f"{scratch_dir}/t").count() == 5
    with pytest.raises(FileNotFoundError):
        current_table(spark, f"{scratch_dir}/none")


def test_rebuilt_aliases_replace_the_stored_ones(spark, scratch_dir):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    bank.alias_rebuild(spark, folder, scratch_dir, needles=("Bank",))
    first = current_table(spark, f"{scratch_dir}/edges")
    again = bank.alias_rebuild(spark, folder, scratch_dir)
    now = current_table(spark, f"{scratch_dir}/edges")
    key = ["src", "dst", "resolution_tier"]
    fresh = bank.alias_rebuild(spark, folder).select(*key)
    assert again.select(*key).exceptAll(fresh).isEmpty() and fresh.exceptAll(again.select(*key)).isEmpty()
    assert not first.filter("resolution_tier = 'investigative'").select(*key).exceptAll(fresh).isEmpty()
    sent = bank.BankGraph(spark, folder).sent
    stored = now.filter("rel = 'SENT_TO'").select(*sent.columns)
    assert stored.exceptAll(sent).isEmpty() and sent.exceptAll(stored).isEmpty() and sent.filter("amount > 0").count()


def test_fused_table_names_all_banks_of_its_transfers(spark, scratch_dir):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    groups = bank.merge_combine(spark, folder, scratch_dir)
    banks, sent = (current_table(spark, f"{scratch_dir}/{t}") for t in ("vertices", "sent_to"))
    ends = sent.selectExpr("src id").union(sent.selectExpr("dst id")).distinct()
    assert ends.exceptAll(banks.select("id")).isEmpty() and groups.count() < banks.count()
    assert banks.selectExpr("explode(merged_ids) id").exceptAll(bank.BankGraph(spark, folder).vertices.select("id")).isEmpty()


def test_merging_later_wires_equals_a_full_build(spark, scratch_dir):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    wires = bank.BankGraph(spark, folder).wires
    early, late = wires.filter("row_id < 100"), wires.filter("row_id >= 100")
    write_table(build_vertices(early), f"{scratch_dir}/vertices")
    write_table(build_edges(early), f"{scratch_dir}/sent_to")
    columns = ["src", "dst", "amount", "date", "risk_weight"]
    once = bank.merge_wires(spark, late, scratch_dir).select(*columns)
    twice = bank.merge_wires(spark, late, scratch_dir).select(*columns)
    full = build_edges(wires).select(*columns)
    for merged in (once, twice):
        assert merged.exceptAll(full).isEmpty() and full.exceptAll(merged).isEmpty()
