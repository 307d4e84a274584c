"""Test scratch storage for intermediate data and the atomicity of table writes."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from tallyhouse.sources.inputs import read_table
from tallyhouse.sources.scratch import Scratch, get_checkpoint_dir
from tests.support import make_dataframe, to_local_path, make_payment, values


def test_scratch_space_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    other_scratch_df = Scratch(spark).keep(spark.range(2))
    with Scratch(spark) as scratch:
        assert values(scratch.keep(spark.range(3)), "id") == [0, 1, 2]
        assert to_local_path(scratch.path).is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not to_local_path(scratch.path).exists()
    assert other_scratch_df.count() == 2


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    fake_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=fake_context))


def test_failed_write_commits_no_partial_data(spark, office):
    office.banks.write(make_dataframe(spark, "banks", [(301, "ALDER BANK")]))
    office.payments.append(make_dataframe(spark, "payments", [make_payment(1)]))
    failing_id = F.when(F.col("id") < 9, F.col("id")).otherwise(
        F.raise_error("made up for the test")
    )
    df = spark.range(2, 10, numPartitions=4)
    for table, write in [
        (office.banks, office.banks.write),
        (office.payments, office.payments.append),
    ]:
        failing_df = df.select(failing_id.alias(table.fields[0].name))
        with pytest.raises(Exception, match="made up for the test"):
            write(
                failing_df.unionByName(table.read().limit(0), allowMissingColumns=True)
            )
    assert values(office.banks.read(), "bank_id") == [301]
    assert values(office.payments.read(), "tran_id") == [1]
    assert office.payments.next_id() == 2


def test_append_rejects_missing_column(spark, office):
    with pytest.raises(ValueError, match="tran_amount"):
        office.payments.append(
            make_dataframe(spark, "payments", [make_payment(1)]).drop("tran_amount")
        )


def test_append_rejects_ids_committed_by_concurrent_job(spark, office):
    first_id = office.payments.next_id()
    office.payments.append(
        make_dataframe(spark, "payments", [make_payment(first_id)]), first_id
    )
    with pytest.raises(RuntimeError, match="another job"):
        office.payments.append(
            make_dataframe(
                spark, "payments", [make_payment(first_id), make_payment(first_id + 1)]
            ),
            first_id,
        )
    assert values(office.payments.read(), "tran_id") == [first_id]


def test_append_computes_last_id_without_rereading_files(spark, office, monkeypatch):
    monkeypatch.setattr(
        DataFrameReader, "parquet", lambda *_, **__: pytest.fail("files were read back")
    )
    office.payments.append(
        make_dataframe(
            spark,
            "payments",
            [make_payment(3), make_payment(8, tran_date="2024-01-02"), make_payment(5)],
        )
    )
    assert office.payments.next_id() == 9


def test_last_id_includes_null_dates_and_duplicates_but_ignores_null_ids(spark, office):
    null_id_df = make_dataframe(spark, "payments", [make_payment(None)])
    for batch in (
        null_id_df,
        null_id_df.limit(0),
        Scratch(spark).keep(null_id_df.limit(0)),
    ):
        office.payments.append(batch)
        assert office.payments.is_empty()
    batch = [
        make_payment(None),
        make_payment(2),
        make_payment(2),
        make_payment(7, tran_date=None),
    ]
    office.payments.append(make_dataframe(spark, "payments", batch))
    assert values(office.payments.read(), "tran_id") == [None, 2, 2, 7]
    assert office.payments.next_id() == 8


def test_concat_preserves_all_parts_in_order(office, tmp_path):
    parts = [tmp_path / name for name in ("one", "two", "three")]
    for part in parts:
        part.write_text(f"{part.name}\n")
    office.store.fs.concat([str(part) for part in parts])
    assert parts[0].read_text() == "one\ntwo\nthree\n"


def test_move_does_not_overwrite_existing_file(office, tmp_path):
    for name in ("old", "new"):
        (tmp_path / name).write_text(name)
    with pytest.raises(FileExistsError):
        office.store.fs.move(str(tmp_path / "new"), str(tmp_path / "old"))
    assert (tmp_path / "old").read_text() == "old"


@pytest.mark.parametrize("name", ["payments", "accounts", "banks"])
def test_initial_table_load_is_idempotent(spark, office, awkward_dir, name):
    office.take_over(awkward_dir, name).take_over(awkward_dir, name)
    source_df = read_table(spark, awkward_dir, name)
    assert values(getattr(office, name).read(), *source_df.columns) == values(source_df)
