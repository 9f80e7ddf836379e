"""Tests for running a corpus job from the command line."""

import pyarrow.parquet as pq

from smeltery.llm.__main__ import main


def test_archives_sample_pages(spark, sample_data, tmp_path):
    data_dir = sample_data / "sf0.001"
    main(
        [
            "archived_pages",
            str(data_dir),
            str(tmp_path / "listing"),
            str(tmp_path / "archives"),
        ]
    )
    listing = pq.read_table(tmp_path / "listing").to_pylist()
    pages = pq.read_table(data_dir / "pages.parquet").to_pylist()
    assert {row["page_id"]: row["payload_bytes"] for row in listing} == {
        page["page_id"]: len(page["html"].encode()) for page in pages
    }
    assert list(tmp_path.glob("archives/*.warc.zst"))
