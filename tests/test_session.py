"""Tests for checkpoint directories and session config. The cluster addresses are placeholders."""

import tempfile
from pathlib import Path
from unittest.mock import Mock

import pytest

from tickloom.session import configured, get_checkpoint_dir
from tickloom.sources.database import build_embedded_url


def make_mock_session(master: str, **conf: str) -> Mock:
    return Mock(
        conf=conf, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


def test_checkpoint_dir_is_read_from_cluster_config():
    session = make_mock_session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"})
    assert get_checkpoint_dir(session) == "hdfs:///shared"


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head.invalid:7077", "local-cluster[2,1,512]"]
)
def test_cluster_session_does_not_fall_back_to_local_storage(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_mock_session(master))
    with pytest.raises(ValueError, match="JDBC URL"):
        build_embedded_url(make_mock_session(master), "/shared/database")


def test_local_session_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    assert Path(get_checkpoint_dir(make_mock_session("local[8]"))).parent == tmp_path


def test_config_overrides_are_reverted_on_exit(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "99",
        "spark.sql.files.maxRecordsPerFile": "7",
    }
    original_conf = spark.conf.getAll
    with configured(spark, overrides):
        assert spark.conf.getAll == original_conf | overrides
    assert spark.conf.getAll == original_conf
