"""End-to-end pipeline tests on a corpus with injected test cases."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from smeltery.llm.token_shards import read_layout
from smeltery.llm.tokenizer import Tokenizer, load_ranks
from tests.llm.corpus import generate_text, table

PASSAGE = generate_text(1000, 20)


def write_tables(data_dir, rows, toxic_ids) -> str:
    ids = pa.array([doc_id for doc_id, *_ in rows], pa.int64())
    labels = pa.array([int(doc_id in toxic_ids) for doc_id, *_ in rows], pa.int32())
    pq.write_table(table(rows), data_dir / "documents.parquet")
    pq.write_table(
        pa.table({"doc_id": ids, "toxic": labels}), data_dir / "labels.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [PASSAGE]}), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [(n, generate_text(n, 150), "ab"[n % 2]) for n in range(100)]
    # The insult is synthetic test data.
    toxic = [
        (n, f"{generate_text(n, 20)} blockhead {generate_text(-n - 1000, 20)}", "a")
        for n in range(100, 130)
    ]
    injected = [
        (200, generate_text(4, 150).upper(), "a"),
        (201, f"{generate_text(201, 80)} {PASSAGE}", "a"),
        *(
            (202, None, "a"),
            (203, "", None),
            (None, generate_text(204, 50), "a"),
            clean[0],
        ),
    ]
    data_dir = write_tables(tmp_path, clean + toxic + injected, range(100, 130))
    index = corpus_pipeline.run(spark, data_dir, str(tmp_path / "shards")).collect()

    copies = Counter(row.doc_id for row in index)
    assert {*range(0, 100, 2), 201, 202, None} == {
        n for n, count in copies.items() if count == 2
    }
    assert set(copies) <= {*range(100), 201, 202, None} and len(copies) > 100
    [without_passage] = Tokenizer(load_ranks()).encode(
        [f"{generate_text(201, 80)} ".encode()]
    )
    assert {row.n_tokens for row in index if row.doc_id == 201} == {
        len(without_passage) // 2
    }
    assert read_layout(str(tmp_path / "shards")).tokens == sum(
        row.n_tokens for row in index
    )


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [], ())).isEmpty()
