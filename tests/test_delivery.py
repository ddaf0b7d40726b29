"""Tests for reading and validating CSV deliveries. All file contents, including malformed lines, are synthetic."""

import csv
import io
import random

import pytest

from slotcast.plans.ingestion import read_delivery, validate_delivery
from slotcast.sources.delivery import MISSING_TOKENS, compute_delivery_fingerprint
from tests.helpers import settings

HEADER = "Index,geohash,day,timestamp,demand,RoadType,NumberofLanes,LargeVehicles,Landmarks,Temperature,Weather"
FILES = {
    "train_1.csv": [
        HEADER,
        '1,u4pruy,3,7:15,0.5,"Street, one way",2,Allowed,Yes,1.5e1,Sunny',
        '" 2 ","NA",3.0, 7:15 ,inf,"Ramp ""B""", 3,"",n/a,"18,4",None',
        "1,u4pruy,4",
        '3,"cut, off',
        "",
        HEADER,
        "NA,u4pruy,3,7:15,0.5,Street,2,Allowed,Yes,15,Sunny",
        "9223372036854775808,u4pruy",
        "4,u4pruy,3,7:15,0.5,Street,2,Allowed,Yes,18,4,Sunny",
        "",
    ],
    "test a+b.csv": [
        '"Weather",demand,Index,landmarks',
        "Foggy,0,5000000000,Yes",
        "Foggy,0,5000000000,Yes",
    ],
    "test_no_id.csv": ["geohash", "7"],
    "train_header_only.csv": [HEADER.replace("demand,", "")],
}


def write_files(directory, files, line_end="\n"):
    for name, lines in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            "".join(line + line_end for line in lines).encode()
        )
    return str(directory)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_each_file_is_parsed_with_its_own_header(spark, tmp_path, line_end):
    df = read_delivery(
        spark, write_files(tmp_path / "in", FILES, line_end), str(tmp_path)
    )
    assert df.orderBy("row_id", "day_no").collect() == [
        (
            "train_1.csv",
            1,
            1,
            "u4pruy",
            3,
            "7:15",
            0.5,
            "Street, one way",
            2,
            "Allowed",
            "Yes",
            15.0,
            "Sunny",
        ),
        ("train_1.csv", 1, 1, "u4pruy", 4, *[None] * 8),
        (
            "train_1.csv",
            1,
            2,
            None,
            None,
            " 7:15 ",
            None,
            'Ramp "B"',
            3,
            None,
            None,
            None,
            None,
        ),
        ("train_1.csv", 1, 3, "cut, off", *[None] * 9),
        *[("test a+b.csv", 0, 5_000_000_000, *[None] * 9, "Foggy")] * 2,
    ]
    assert spark.read.parquet(f"{tmp_path}/readings").count() == 6


def test_validation_counts_every_line_once_and_quarantines_rejected_lines(
    spark, tmp_path
):
    report_df = validate_delivery(
        spark, write_files(tmp_path / "in", FILES), str(tmp_path)
    )
    common_missing_cols = (
        "day,timestamp,RoadType,NumberofLanes,LargeVehicles,Landmarks,Temperature"
    )
    assert {row[0]: row[1:] for row in report_df.collect()} == {
        "train_1.csv": (10, 2, 1, 3, 4, 2, 1, ""),
        "test a+b.csv": (2, 0, 0, 0, 2, 0, 1, f"geohash,{common_missing_cols}"),
        "test_no_id.csv": (1, 0, 0, 1, 0, 0, 0, f"Index,{common_missing_cols},Weather"),
        "train_header_only.csv": (0, 0, 0, 0, 0, 0, 0, "demand"),
    }
    quarantined_rows = spark.read.parquet(f"{tmp_path}/quarantine").collect()
    assert sum(row.n_copies for row in quarantined_rows) == 7
    assert {
        ("train_1.csv", "empty", "", 2),
        ("train_1.csv", "bad_id", HEADER, 1),
    } < set(quarantined_rows)


def test_text_round_trips_through_csv_with_many_input_splits(spark, tmp_path):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices('ab ,"\\$é🚧', k=rng.randrange(8))) for _ in range(2000)
    ] + ['"", ' * 5000, "NULL"]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [
            ("RoadType", "Index", "Weather"),
            *zip(texts, range(len(texts)), texts, strict=True),
        ]
    )
    input_dir = write_files(
        tmp_path,
        {
            "train.csv": buffer.getvalue().splitlines(),
            "test.csv": ["\ufeffIndex", "-1"],
        },
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
        rows = read_delivery(spark, input_dir).orderBy("row_id").collect()
    expected = [None, *(None if text in MISSING_TOKENS else text for text in texts)]
    assert [row.road_type for row in rows] == [row.weather for row in rows] == expected


def test_part_files_are_validated_as_one_file(spark, tmp_path):
    part_files = {
        "file_name=train.csv/a": ["Index,day", "1,5"],
        "file_name=train.csv/b": ["day,Index", "6,1", "x,x"],
    }
    assert validate_delivery(spark, write_files(tmp_path, part_files)).first()[:8] == (
        "train.csv",
        3,
        0,
        0,
        1,
        2,
        0,
        1,
    )


@pytest.mark.parametrize(
    ("name", "absent"), [("train_1.csv", "test"), ("test_no_id.csv", "train")]
)
def test_delivery_requires_train_and_test_files(spark, tmp_path, name, absent):
    with pytest.raises(FileNotFoundError, match=f"No {absent} file"):
        read_delivery(spark, write_files(tmp_path, {name: FILES[name]}))


def test_missing_directory_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere does not exist"):
        read_delivery(spark, f"{tmp_path}/nowhere")


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    original_fingerprint = compute_delivery_fingerprint(
        spark, write_files(tmp_path, FILES)
    )
    assert compute_delivery_fingerprint(spark, str(tmp_path)) == original_fingerprint
    assert (
        compute_delivery_fingerprint(
            spark, write_files(tmp_path, {"test_no_id.csv": ["Index"]})
        )
        != original_fingerprint
    )
