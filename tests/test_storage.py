"""Tests for control files, leases and the shared scratch directory."""

import os
import time
from types import SimpleNamespace

import pytest

from millrace import session, storage
from millrace.sources.direct import read_first_records
from tests.support import to_rows


def test_journal_records_are_sequential_and_immutable(spark, tmp_path):
    journal = storage.Journal(spark, str(tmp_path / "journal"))
    for sequence_number in range(1, 12):
        assert journal.last_number() == sequence_number - 1
        journal.put(sequence_number, {"note": f"é{sequence_number}"})
    with pytest.raises(FileExistsError):
        journal.put(11, {"note": "rival"})
    assert journal.get(11) == {"note": "é11"}
    assert spark.read.json(journal.path).count() == 11


def test_long_header_is_not_truncated(spark, tmp_path):
    (tmp_path / "wide.csv").write_bytes(("\ufeff" + "é," * 5000 + "\r\nrow").encode())
    (header,) = read_first_records(spark, [str(tmp_path / "wide.csv")]).values()
    assert header.splitlines() == ["é," * 5000]


def test_active_lease_is_renewed_and_prevents_concurrent_runs(spark, tmp_path):
    with storage.exclusive_run(spark, str(tmp_path), lease_seconds=1):
        time.sleep(1.5)
        with pytest.raises(storage.RunInProgressError), storage.exclusive_run(
            spark, str(tmp_path), lease_seconds=1
        ):
            pass
    with storage.exclusive_run(spark, str(tmp_path)):
        pass
    assert not list(tmp_path.iterdir())


def test_expired_lease_is_ignored_but_not_deleted(spark, tmp_path):
    expired_lease = tmp_path / "killed.lease"
    expired_lease.touch()
    os.utime(expired_lease, (time.time() - 600,) * 2)
    with storage.exclusive_run(spark, str(tmp_path)):
        pass
    assert expired_lease.exists()


def test_materialize_truncates_lineage_using_shared_dir(spark, table):
    materialized_df = session.materialize(table("id int", [(1,)]), "example")
    shared_dir = storage.qualify_path(spark, session.get_shared_dir(spark))
    assert to_rows(materialized_df) == [(1,)]
    assert all(
        storage.qualify_path(spark, path).startswith(f"{shared_dir}/example-")
        for path in materialized_df.inputFiles()
    )


def make_fake_cluster_session(conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_cluster_requires_configured_shared_dir():
    assert (
        session.get_shared_dir(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:/shared/"})
        )
        == "hdfs:/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(make_fake_cluster_session({}))


def test_background_jobs_are_awaited_and_propagate_errors(spark):
    with session.side_jobs(spark) as submit:
        count_future = submit(spark.range(7).count)
    assert count_future.done() and count_future.result() == 7
    with pytest.raises(ZeroDivisionError), session.side_jobs(spark) as submit:
        submit(divmod, 1, 0)


def test_working_tables_are_deleted_on_context_exit(spark):
    with session.working_tables(spark, "test") as store:
        counts_df = store(
            spark.range(100).selectExpr("id % 2 AS odd").groupBy("odd").count()
        )
        temp_files = counts_df.inputFiles()
        materialized_df = session.materialize(counts_df, "kept")
    assert temp_files and not any(storage.exists(spark, file) for file in temp_files)
    assert sorted(materialized_df.collect()) == [(0, 50), (1, 50)]
    assert spark.conf.get(session.SHUFFLE_CLEANUP_SETTING) == "false"
