import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from rollcall.llm.piece_encoding import decode_tokens
from rollcall.operators.frames import create_literal_df
from rollcall.storage.scratch import materialize
from tests.llm.texts import EDGE_CASE_TEXTS, prose, with_clashing_columns
from tests.support.compare import collect_sorted_rows, values

QUESTION = prose(100, 20)
FOOTER = prose(101, 8)
NOTICE = prose(102, 12)


@pytest.fixture
def folder_with(spark, tmp_path):
    def write_inputs(rows):
        docs_df = create_literal_df(
            spark, rows, "doc_id long, text string, source string"
        )
        docs_df.withColumn("n_chars", length("text").cast("long")).write.parquet(
            str(tmp_path / "documents.parquet")
        )
        benchmark_df = create_literal_df(
            spark, [(1, QUESTION)], "item_id long, text string"
        )
        benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
        return str(tmp_path)

    return write_inputs


def test_pipeline_applies_every_stage(spark, folder_with, model_path):
    rows = [
        (1, prose(1, 49), "a"),
        (2, "la " * 80, "a"),
        (3, f"{prose(3, 100)} {QUESTION}", "a"),
    ]
    rows += [(4, prose(4, 200), "a"), (5, prose(4, 200), "b"), (6, prose(4, 190), "c")]
    rows += [(seed, f"{prose(seed, 60)}\n{FOOTER}", "blog") for seed in range(10, 16)]
    rows += [
        (seed, f"{NOTICE}\n{prose(seed, 60)}", f"site {seed}") for seed in range(20, 25)
    ]
    expected = {
        4: prose(4, 200),
        **{seed: prose(seed, 60) for seed in (*range(10, 16), *range(20, 24))},
    }
    expected[24] = f"{NOTICE}\n{prose(24, 60)}"

    decoded_df = decode_tokens(
        corpus_pipeline.run(spark, folder_with(rows)), model_path
    )
    assert collect_sorted_rows(decoded_df, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in expected.items()
    ]


def test_stages_handle_edge_cases_and_preserve_schema(spark, folder_with, model_path):
    long_text = prose(3, 100_000)
    rows = [(20 + i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, prose(1, 60), "a")
    ]
    rows += [
        (1, prose(2, 60), "a"),
        (1, prose(2, 60), "a"),
        (2, long_text, "a"),
        (2, prose(4, 60), None),
    ]
    input_dir = folder_with(rows)
    docs_df = with_clashing_columns(
        spark.read.parquet(f"{input_dir}/documents.parquet"),
        "kept",
        "kept_text",
        "contaminated",
    )
    results = {
        name: materialize(stage(spark, docs_df, input_dir))
        for name, stage in corpus_pipeline.STAGES
    }

    assert values(results.pop("sentencepiece"), "round_trip") == [True] * len(rows)
    for result_df in results.values():
        assert result_df.dtypes == docs_df.dtypes
        assert set(
            collect_sorted_rows(result_df, "kept", "kept_text", "contaminated", "row")
        ) == {("mine",) * 4}
    assert values(results["quality_rules"], "doc_id") == [None, 1, 1, 2, 2]
    assert (
        collect_sorted_rows(results["line_dedup"])
        == collect_sorted_rows(results["decontamination"])
        == collect_sorted_rows(docs_df)
    )
    assert values(results["jaccard_join"], "doc_id") == [
        1,
        2,
        *(20 + i for i in range(len(EDGE_CASE_TEXTS)) if i != 5),
    ]
    assert values(results["jaccard_join"].filter("doc_id = 2"), "text") == [long_text]


def test_cli_writes_empty_output_for_empty_input(spark, folder_with, model_path):
    input_dir = folder_with([])
    corpus_pipeline.main([input_dir, f"{input_dir}/tokens"])
    assert spark.read.parquet(f"{input_dir}/tokens").select("token_ids").count() == 0
