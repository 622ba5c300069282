"""Question routing, context retrieval and retrieval quality reports.

`questions` has the columns `question_id`, `question` and, for vector search, `embedding`. Rows with
the same ID are duplicate deliveries of one question.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from briefsmith.functions import labels, prompts
from briefsmith.functions.text import strip
from briefsmith.operators.neighbors import PassageIndex, explode_ranked_neighbors
from briefsmith.runtime.bounded import deduplicate_by_key
from briefsmith.runtime.frames import constant


def deduplicate_questions(
    questions: DataFrame, index: PassageIndex | None = None
) -> DataFrame:
    """Return one row per `question_id`.

    Avoids shuffling embeddings for a non-broadcast `index`, since its search shuffles them anyway.
    """
    if index is None or "embedding" not in questions.columns or index.is_broadcast:
        return questions.dropDuplicates(["question_id"])
    return deduplicate_by_key(questions, "question_id")


def route(
    questions: DataFrame,
    keywords: Sequence[str] = labels.RETRIEVAL_KEYWORDS,
    index: PassageIndex | None = None,
) -> DataFrame:
    """Trim questions, drop blanks and duplicates, and flag those needing retrieval as `routed`."""
    non_blank = questions.withColumn("question", strip("question")).filter(
        F.col("question") != ""
    )
    is_routed = labels.needs_retrieval("question", keywords)
    return deduplicate_questions(non_blank, index).withColumn("routed", is_routed)


def with_context(questions: DataFrame, index: PassageIndex | None) -> DataFrame:
    """Add `context`, built from each question's nearest passages, and their count `n_passages`.

    Duplicates of a nearer passage are dropped and not replaced. The context is empty if there is
    no index or no embedding.
    """
    if index is None:
        return questions.withColumns({"n_passages": F.lit(0), "context": F.lit("")})
    return (
        index.search(questions)
        .withColumn("neighbors", prompts.deduplicate_passages(F.col("neighbors")))
        .withColumns(
            {
                "n_passages": F.array_size("neighbors"),
                "context": prompts.format_cited_context("neighbors"),
            }
        )
        .drop("neighbors")
    )


def with_prompt(
    routed: DataFrame, index: PassageIndex | None, persona: str
) -> DataFrame:
    """Add `context` and the serving `prompt`, retrieving passages only for `routed` questions."""
    if index is not None:
        routed = routed.withColumn(
            "embedding", F.when(F.col("routed"), F.col("embedding"))
        )
    prompt = prompts.serving_prompt(persona, "question", F.col("context"))
    return with_context(routed, index).withColumn("prompt", prompt)


def count_keyword_matches(
    questions: DataFrame, keywords: Sequence[str] = labels.RETRIEVAL_KEYWORDS
) -> DataFrame:
    """Count the questions that match each keyword, and those that match only that keyword."""
    matched = F.filter(
        F.lit(list(keywords)), lambda keyword: F.col("lowered").contains(keyword)
    )
    # Match before deduplicating, so that IDs are shuffled instead of question text.
    matches_df = (
        questions.select("question_id", F.lower("question").alias("lowered"))
        .select(
            "question_id",
            F.when(F.col("lowered").isNotNull(), matched).alias("keywords"),
        )
        .select(
            "question_id",
            (F.array_size("keywords") == 1).alias("alone"),
            F.explode("keywords").alias("keyword"),
        )
        .distinct()
    )
    keyword_df = constant(
        questions.sparkSession, F.explode(F.lit(list(keywords))).alias("keyword")
    )
    return (
        matches_df.unionByName(keyword_df, allowMissingColumns=True)
        .groupBy("keyword")
        .agg(
            F.count("question_id").alias("n_questions"),
            F.count_if("alone").alias("n_only"),
        )
    )


def usage_by_source(questions: DataFrame, passages: DataFrame) -> DataFrame:
    """Report total and unused passages, hits, questions served and mean distance per source."""
    index = PassageIndex(passages.select("passage_id", "source", "embedding"))
    queries = deduplicate_questions(questions.select("question_id", "embedding"), index)
    hits = explode_ranked_neighbors(index.search(queries))
    usage = hits.groupBy("source").agg(
        F.count_distinct("passage_id").alias("n_used"),
        F.count("*").alias("n_hits"),
        F.count_distinct("question_id").alias("n_questions"),
        F.avg("distance").alias("avg_distance"),
    )
    return (
        passages.groupBy("source")
        .agg(F.count("*").alias("n_passages"))
        .join(usage, "source", "left")
        .select(
            "source",
            "n_passages",
            (F.col("n_passages") - F.zeroifnull("n_used")).alias("n_unused"),
            F.zeroifnull("n_hits").alias("n_hits"),
            F.zeroifnull("n_questions").alias("n_questions"),
            "avg_distance",
        )
    )


def rank_knowledge_gaps(
    questions: DataFrame, passages: DataFrame, top_n: int = 100
) -> DataFrame:
    """Rank the `top_n` routed questions that are furthest from their nearest passage."""
    index = PassageIndex(passages.select("passage_id", "embedding"), k=1)
    routed = questions.filter(
        labels.needs_retrieval("question") & F.col("embedding").isNotNull()
    )
    queries = deduplicate_questions(
        routed.select("question_id", "question", "embedding"), index
    )
    search_results = index.search(queries)
    order = (F.desc("distance"), "question_id")
    # Every hit has rank 1, so the window has a single partition, limited to `top_n` rows.
    return (
        explode_ranked_neighbors(search_results)
        .orderBy(*order)
        .limit(top_n)
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("rank").orderBy(*order))
        )
        .select("rank", "question_id", "question", "passage_id", "distance")
    )
