from rollcall.session import get_shuffle_partitions, clone_session


def test_clone_session_inherits_config_and_isolates_overrides(spark):
    parent = spark.newSession()
    parent.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    parent.conf.set("fs.example.endpoint", "somewhere")
    # A second getOrCreate leaves cluster configs like this in the session, even though conf.set rejects them.
    parent._jsparkSession.sessionState().conf().setConfString(
        "spark.executor.memory", "3g"
    )

    clone = clone_session(parent, {"spark.sql.shuffle.partitions": 3})
    assert (
        clone.conf.get("spark.sql.session.timeZone"),
        get_shuffle_partitions(clone),
    ) == ("Asia/Tokyo", 3)
    assert clone.conf.get("fs.example.endpoint") == "somewhere"
    assert get_shuffle_partitions(parent) == get_shuffle_partitions(spark)
