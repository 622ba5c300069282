import re

import numpy as np
import pytest
from briefsmith.plans import knowledge as queries
from briefsmith.sources.documents import read_documents
from tests.helpers import read_table_rows, collect_sorted_rows


def test_index_covers_all_documents_with_distinct_chunk_embeddings(
    spark, data_dir, tmp_path
):
    text_by_source, embedding_by_chunk = {}, {}
    for source, chunk_index, chunk, embedding in collect_sorted_rows(
        queries.build_knowledge_index(spark, data_dir, tmp_path)
    ):
        assert (
            len(text_by_source.setdefault(source, "")) == 300 * chunk_index
            and 0 < len(chunk) <= 300
        )
        assert (
            len(embedding) == 384
            and embedding_by_chunk.setdefault(chunk, embedding) == embedding
        )
        text_by_source[source] += chunk
    files = [row for row in read_table_rows(data_dir, "knowledge_files") if row["text"]]
    assert text_by_source == {
        row["source"]: re.sub("\r\n|\r", "\n", row["text"]) for row in files
    }
    assert len(set(map(tuple, embedding_by_chunk.values()))) == len(embedding_by_chunk)
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert collect_sorted_rows(report_df) == collect_sorted_rows(
        queries.chunk_counts(spark, data_dir)
    )


def test_read_documents_repartitions_a_large_file_list(spark, tmp_path):
    filenames_df = spark.range(0, 50_000, numPartitions=1).selectExpr(
        "string(id) AS source"
    )
    assert read_documents(filenames_df, tmp_path).rdd.getNumPartitions() > 20
