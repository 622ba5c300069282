import base64
import random
import re
from collections import Counter

from briefsmith.llm import quality, queries
from tests.helpers import (
    in_order,
    get_physical_plan,
    read_table_rows,
    collect_sorted_rows,
)
from tests.llm.cases import (
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_documents,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_quality_counts(doc_id, text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        *(
            doc_id,
            len(words),
            sum(map(len, words)),
            len(re.findall("[#*$%&|<>]", text or "")),
        ),
        *(len(lines) - len(set(lines)), len(repeated_positions)),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def generate_noise_text(n_bytes):
    encoded = base64.b85encode(random.Random(0).randbytes(n_bytes)).decode()
    return " ".join(re.findall(".{1,30}", encoded))[:n_bytes]


def test_word_counts_match_reference_on_edge_cases(spark):
    rows = [
        *make_edge_case_rows(),
        (20, "a a a a"),
        (21, "a b c\n \n \na b c\na b c\r\n#<é>"),
        (22, "c a b"),
    ]
    quality_df = quality.evaluate_quality(documents(spark, rows))
    assert collect_sorted_rows(quality_df, *BASE_COLUMNS) == in_order(
        reference_quality_counts(*row) for row in rows
    )
    assert quality_df.filter("base_failed AND kept OR kept IS NULL").isEmpty()
    assert len(set(quality_df.columns)) == len(quality_df.columns)


def test_sample_counts_match_reference_and_high_quality_documents_pass(
    spark, sample_dir
):
    quality_df = queries.evaluate_document_quality(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(quality_df)
    rows = collect_sorted_rows(quality_df, *BASE_COLUMNS, "kept")
    expected = [
        reference_quality_counts(*row)
        for row in sorted(load_sample_documents(sample_dir))
    ]
    assert [row[:-1] for row in rows] == expected
    high_quality_ids = {
        row["doc_id"] for row in read_table_rows(sample_dir, "labels") if row["quality"]
    }
    kept_flags = [row[-1] for row in rows if row[0] in high_quality_ids and not row[-2]]
    assert sum(kept_flags) >= 0.99 * len(kept_flags) > 0


def test_each_rule_reports_its_rejection_reason(spark):
    sequential_urls = " ".join(
        f"https://shop.test/catalog/item?colour=red&page={n}" for n in range(300)
    )
    texts_by_reason = {
        None: generate_text(1, 50),
        "too_few_words": generate_text(1, 49),
        "repeated_words": generate_text(1, 40) + (" " + generate_text(2, 21)) * 2,
        "repetitive": sequential_urls,
        "incompressible": generate_noise_text(5000),
        "odd_chunks": f"{generate_noise_text(9000)} {sequential_urls[:8000]}",
    }
    quality_df = quality.evaluate_quality(
        documents(spark, enumerate(texts_by_reason.values()))
    )
    assert [
        row[1] for row in collect_sorted_rows(quality_df, "doc_id", "reason")
    ] == list(texts_by_reason)


def test_compression_ratio_threshold_depends_on_text_length(spark):
    quality_df = quality.evaluate_quality(
        documents(
            spark, [(1, generate_noise_text(600)), (2, generate_noise_text(1900))]
        ),
        quality.QualityRules(least_words=1),
    )
    (_, short_ratio, short_kept), (_, long_ratio, long_kept) = collect_sorted_rows(
        quality_df, "doc_id", "compression_ratio", "kept"
    )
    assert short_ratio >= long_ratio and short_kept and not long_kept


def test_quality_filter_preserves_input_columns_and_handles_empty_input(spark):
    docs_df = documents(spark, [(1, generate_text(1, 80)), (2, None)])
    assert (
        quality.drop_rejected(docs_df).collect()
        == docs_df.filter("doc_id = 1").collect()
    )
    assert quality.evaluate_quality(documents(spark, [])).collect() == []
