from contextlib import ExitStack
from types import SimpleNamespace

import pytest

from gatelog.functions.paths import without_scheme
from gatelog.session import (
    SHARED_FOLDER_SETTING,
    materialize,
    prepare_session,
    session_settings,
    get_shared_folder,
)


def test_materialize_writes_to_shared_folder(spark):
    df = materialize(spark.range(3))
    assert df.count() == 3
    assert all(
        without_scheme(get_shared_folder(spark)) in path for path in df.inputFiles()
    )


def test_cluster_requires_configured_shared_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={SHARED_FOLDER_SETTING: "hdfs:///shared/"}, sparkContext=spark_context
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_prepare_session_preserves_caller_settings_except_time_zone(spark):
    caller_settings = {
        "spark.sql.session.timeZone": "Asia/Tokyo",
        "spark.sql.codegen.hugeMethodLimit": "9",
    }
    with session_settings(spark, caller_settings):
        prepare_session(spark)
        assert [spark.conf.get(key) for key in caller_settings] == ["UTC", "9"]


def test_overlapping_contexts_restore_original_settings(spark):
    key = "spark.gatelog.overlapping"
    with ExitStack() as stack:
        with session_settings(spark, {key: "first"}):
            stack.enter_context(session_settings(spark, {key: "second"}))
        assert spark.conf.get(key, None) == "second"
    assert spark.conf.get(key, None) is None
