"""Tests for table locations, versioned writes and the shared directory."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError

from latecast.errors import LatecastError, MissingInputError
from latecast.session import get_shared_dir, new_work_dir
from latecast.sources import folders
from latecast.sources.database import DatabaseTable
from latecast.sources.tables import read_table, write_table
from tests.support import assert_same_rows, create_df

ID_SCHEMA = {"id": "bigint"}


def test_new_version_replaces_old_without_affecting_existing_readers(spark, tmp_path):
    old_df = write_table(spark.range(2), str(tmp_path))
    write_table(spark.range(5), str(tmp_path))
    assert (old_df.count(), read_table(spark, str(tmp_path), ID_SCHEMA).count()) == (
        2,
        5,
    )


def test_failed_write_is_not_published(spark, tmp_path):
    write_table(spark.range(2), str(tmp_path))
    ids_df = spark.range(9, numPartitions=3)
    failing_df = ids_df.selectExpr("if(id = 8, raise_error('lost'), id) AS id")
    with pytest.raises(Exception, match="lost"):
        write_table(failing_df, str(tmp_path))
    assert read_table(spark, str(tmp_path), ID_SCHEMA).count() == 2


def test_publish_fails_on_concurrent_write_conflict(spark, tmp_path):
    def write_with_conflict(path: str) -> None:
        write_table(spark.range(2), str(tmp_path))
        spark.range(5).write.parquet(path)

    with pytest.raises(LatecastError, match="another job"):
        folders.publish_version(spark, str(tmp_path), write_with_conflict)
    assert read_table(spark, str(tmp_path), ID_SCHEMA).count() == 2


@pytest.mark.parametrize("file_format", ["parquet", "json", "csv"])
def test_rows_round_trip_in_every_format(spark, tmp_path, file_format):
    texts = [
        " padded ",
        'a "b", c',
        "two\nlines",
        "back\\slash\\",
        "#hash",
        "Zürich 🚚",
    ]
    texts += ["null", None]
    rows = [{"id": i, "text": text, "number": i / 3} for i, text in enumerate(texts)]
    df = create_df(spark, ID_SCHEMA | {"text": "string", "number": "double"}, rows)
    assert_same_rows(
        write_table(df, str(tmp_path), file_format).collect(), df.collect()
    )


def test_json_preserves_microseconds(spark, tmp_path):
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 7)
    df = create_df(spark, {"time": "timestamp_ntz"}, [{"time": timestamp}])
    assert write_table(df, str(tmp_path), "json").first().time == timestamp


def test_missing_tables_are_reported_by_name(spark, tmp_path):
    spark.range(3).createOrReplaceTempView("present")
    assert read_table(spark, "catalog:present", ID_SCHEMA).count() == 3
    for location in ("catalog:absent", str(tmp_path / "absent")):
        with pytest.raises(MissingInputError, match="absent"):
            read_table(spark, location, ID_SCHEMA)


def test_database_table_repr_hides_credentials():
    # The URL and password are dummy values.
    url = "jdbc:example://db.invalid?password=sesame"
    table = DatabaseTable(url, "scores", {"password": "sesame"})
    assert table.connection_options()["dbtable"] == "scores"
    assert "sesame" not in repr(table)


@pytest.mark.parametrize(
    ("state", "error"), [("42P01", MissingInputError), ("28000", Py4JJavaError)]
)
def test_only_undefined_table_sqlstate_raises_missing_input(spark, state, error):
    class FailingDatabaseTable(DatabaseTable):
        def read(self, spark):
            raise Py4JJavaError(
                "load", spark._jvm.java.sql.SQLException("refused", state)
            )

    with pytest.raises(error):
        read_table(spark, FailingDatabaseTable("jdbc:none", "scores"), ID_SCHEMA)


def _make_fake_session(master: str, conf: dict) -> SimpleNamespace:
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf, chosen=checkpoint_dirs)


def test_shared_dir_uses_configured_checkpoint_dir():
    session = _make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert new_work_dir(session, "job").startswith("hdfs:///shared/")
    assert session.chosen == ["hdfs:///shared"]


def test_only_local_sessions_fall_back_to_temp_dir():
    assert Path(get_shared_dir(_make_fake_session("local[2]", {}))).is_dir()
    with pytest.raises(LatecastError, match="spark.checkpoint.dir"):
        get_shared_dir(_make_fake_session("yarn", {}))
