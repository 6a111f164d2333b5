"""End-to-end tests that every pipeline stage takes effect in the final data mix."""

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from pulseloom.llm.simhash import compute_fingerprint
from pulseloom.sources.scratch import as_table
from tests.llm.support import records


def test_mix_is_filtered_deduplicated_and_decontaminated(
    spark, corpus_dir, corpus, monkeypatch
):
    def capture_table(df, name):
        stage_outputs.append(as_table(df, name))
        return stage_outputs[-1]

    stage_outputs = []
    monkeypatch.setattr(corpus_pipeline, "as_table", capture_table)
    result = corpus_pipeline.run(spark, corpus_dir)
    filtered, line_deduped, near_deduped, decontaminated, _ = (
        {row["doc_id"]: row for row in records(table)} for table in stage_outputs
    )
    assert (
        corpus.keys()
        > filtered.keys()
        == line_deduped.keys()
        > near_deduped.keys()
        > decontaminated.keys()
    )
    assert len(decontaminated) > 0.6 * len(corpus)

    texts = [row["text"] for row in decontaminated.values()]
    assert all(row["n_chars"] == len(row["text"]) for row in decontaminated.values())
    assert (
        max(Counter(line for text in texts for line in set(text.splitlines())).values())
        < 10
    )
    assert len({compute_fingerprint(text.encode(), 3) for text in texts}) == len(texts)
    benchmark_items = pq.read_table(f"{corpus_dir}/benchmark.parquet")[
        "text"
    ].to_pylist()
    assert not any(item in text for item in benchmark_items for text in texts)

    mixed_rows = records(result)
    assert all(
        row == decontaminated[row["doc_id"]] | {"epoch": row["epoch"]}
        for row in mixed_rows
    )
    upsampling_ratio = sum(len(row["text"].split()) for row in mixed_rows) / sum(
        len(t.split()) for t in texts
    )
    assert abs(upsampling_ratio - 1.5) < 0.03


def test_empty_input_produces_empty_mix(spark, corpus_dir, tmp_path, monkeypatch):
    for name, n_rows in (("documents", 0), ("benchmark", 5)):
        table = pq.read_table(f"{corpus_dir}/{name}.parquet")
        pq.write_table(table.slice(0, n_rows), tmp_path / f"{name}.parquet")
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", str(tmp_path), f"{tmp_path}/mix"]
    )
    corpus_pipeline.main()
    assert spark.read.parquet(f"{tmp_path}/mix").collect() == []
