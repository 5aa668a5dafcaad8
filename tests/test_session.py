"""Test that default settings preserve user-defined Spark session config."""

from fleetledger.session import default_settings


def test_default_settings_preserve_user_config_and_reset_on_exit(spark, settings):
    user_key = "spark.sql.files.maxRecordsPerFile"
    unset_key = "spark.sql.files.minPartitionNum"
    settings({user_key: "5"})
    with default_settings(spark, {user_key: "7", unset_key: "7"}):
        assert (spark.conf.get(user_key), spark.conf.get(unset_key)) == ("5", "7")
    assert (spark.conf.get(user_key), spark.conf.get(unset_key, None)) == ("5", None)
