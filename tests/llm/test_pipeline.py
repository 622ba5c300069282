import hashlib

import pytest

import corpus_pipeline
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.cases import make_edge_case_rows, generate_text, with_conflicting_columns

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_ITEM_TEXT = generate_text(500, 30)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a pipeline runner that takes (id, text) rows and returns the input and stage outputs."""

    def run_pipeline(rows):
        docs_df = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
        docs_df.write.parquet(f"{tmp_path}/documents.parquet")
        items_df = make_df(
            spark,
            "item_id bigint, text string",
            [(1, BENCHMARK_ITEM_TEXT), (None, None)],
        )
        items_df.write.parquet(f"{tmp_path}/benchmark.parquet")
        corpus_pipeline.run(spark, tmp_path, tmp_path / "stages")
        stage_names = [name for name, _ in corpus_pipeline.STAGES]
        return docs_df, *(
            spark.read.parquet(f"{tmp_path}/stages/{name}") for name in stage_names
        )

    return run_pipeline


def test_applies_each_stage_and_preserves_clean_documents(run, byte_tokenizer):
    shared_passage = generate_text(400, 51)
    injected_rows = [
        (20, generate_text(20, 200)),
        (21, generate_text(20, 195)),
        (22, f"{generate_text(22, 100)}({shared_passage})"),
        (23, f"[{shared_passage}]{generate_text(23, 100)}"),
        (24, f"{generate_text(24, 100)} {BENCHMARK_ITEM_TEXT}"),
        (25, "buy now " * 100),
    ]
    docs_df, *stage_dfs, encoded_df = run([*make_edge_case_rows(), *injected_rows])
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    min_id, max_id = -(2**63), 2**63 - 1
    assert [
        [doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")] for df in stage_dfs
    ] == [
        [None, min_id, 6, 8, 8, 9, 9, 20, 21, 22, 23, 24, max_id],
        [min_id, 6, 8, 9, 20, 22, 23, 24],
        [min_id, 6, 8, 9, 20, 22, 23, 24],
        [min_id, 6, 8, 9, 20, 22, 23],
    ]
    texts = dict(collect_sorted_rows(stage_dfs[-1], "doc_id", "text"))
    assert (texts[6], texts[20]) == (generate_text(6, 30_000), generate_text(20, 200))
    assert (texts[22], texts[23]) == (
        f"{generate_text(22, 100)}()",
        f"[]{generate_text(23, 100)}",
    )
    assert stage_dfs[-1].filter("n_chars <> length(text)").isEmpty()
    token_ids = {
        n: byte_tokenizer.encode(texts[n], add_special_tokens=False).ids for n in texts
    }
    assert collect_sorted_rows(encoded_df) == [
        (
            n,
            token_ids[n],
            len(token_ids[n]),
            hashlib.sha256(texts[n].encode()).hexdigest(),
        )
        for n in texts
    ]


def test_all_stages_handle_empty_input(run):
    assert all(df.isEmpty() for df in run([]))
