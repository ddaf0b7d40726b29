import pytest

from slotcast.session import build_session

pytest.register_assert_rewrite("tests.helpers")

TEST_SETTINGS = {
    "spark.driver.memory": "6g",
    # The tests run thousands of tiny plans, too short-lived to benefit from the optimising JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    # Without native libraries Hadoop forks a process per file, so disable checksum and _SUCCESS files.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "spark.default.parallelism": "3",
    "spark.sql.shuffle.partitions": "8",
    # A time zone with daylight saving exposes accidental conversions of timezone-naive timestamps.
    "spark.sql.session.timeZone": "Europe/Berlin",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint_conf = {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))}
    session = build_session("local[*]", TEST_SETTINGS | checkpoint_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session
