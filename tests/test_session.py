from tillwatch.session import clone_session


def test_clone_session_preserves_checkpoint_dir_set_at_runtime(spark, tmp_path):
    session = spark.newSession()
    session._jsparkSession.sessionState().conf().setConfString(
        "spark.checkpoint.dir", str(tmp_path)
    )
    cloned_session = clone_session(session, {"spark.sql.shuffle.partitions": "3"})
    assert cloned_session.conf.get("spark.checkpoint.dir") == str(tmp_path)
    assert cloned_session.conf.get("spark.sql.shuffle.partitions") == "3"
