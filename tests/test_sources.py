from unittest.mock import Mock

import pytest

from lotwise.frames import from_records
from lotwise.schemas import LINK_SCHEMA
from lotwise.sources.tables import SchemaError, conform_to_schema, read_database_table
from lotwise.storage import new_checkpoint_path, get_checkpoint_dir


def make_link(url: str, name: str | None = None, **extra_fields) -> dict:
    return {"url": url, "name": name, "url_txt": url, **extra_fields}


def test_conform_to_schema_rejects_wrong_types_and_missing_columns(spark):
    with pytest.raises(
        SchemaError,
        match="id should be bigint but is string; url should be string but is absent",
    ):
        conform_to_schema(
            spark.sql("SELECT '1' AS id, 'x' AS name, 'y' AS url_txt"), LINK_SCHEMA
        )


def test_jdbc_read_is_partitioned_by_id_range(spark):
    session = Mock()
    stored_df = from_records(
        spark, [make_link("a", id=3)], {**LINK_SCHEMA, "id": "int"}
    )
    session.read.jdbc.side_effect = [spark.sql("SELECT 3, 90"), stored_df]
    result_df = read_database_table(
        session, "jdbc:example", "page_links", 4, fetchsize="100"
    )
    assert dict(result_df.dtypes) == LINK_SCHEMA
    session.read.jdbc.assert_called_with(
        "jdbc:example", "page_links", "id", 3, 90, 4, properties={"fetchsize": "100"}
    )


def mock_cluster_session(conf: dict) -> Mock:
    return Mock(
        conf=conf, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )


def test_checkpoint_path_is_under_configured_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_checkpoint_path(session).startswith("hdfs:///shared/lotwise-")
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_cluster_requires_shared_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_cluster_session({}))
