import pyarrow.parquet as pq

from slotcast.llm.__main__ import main
from tests.helpers import get_sample_dir
from tests.llm.made_up_texts import read_sample_rows


def test_writes_output_to_directory_named_after_job(spark, tmp_path):
    main(["page_texts", "--data", get_sample_dir("sf0.001"), "--out", str(tmp_path)])
    assert pq.read_table(tmp_path / "page_texts").num_rows == len(
        read_sample_rows("pages")
    )
