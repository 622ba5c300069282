"""Queries for question routing, passage retrieval and question answering."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from briefsmith.jobs import answering
from briefsmith.jobs.knowledge import PASSAGE_KEY, spread_passages, stored_index
from briefsmith.operators import retrieval, tokens
from briefsmith.operators.inference import SERVING, EncoderLoader, ModelLoader, Tagged
from briefsmith.operators.neighbors import PassageIndex, explode_ranked_neighbors
from briefsmith.plans import sql
from briefsmith.runtime.scratch import checkpoint, create_scratch_folder
from briefsmith.sources.catalog import load_catalog
from briefsmith.sources.tables import load
from briefsmith.standins import HashingEncoder, QuotingModel, StallingModel

_SHORT_TIMEOUT_SERVING = replace(SERVING, timeout_seconds=1, concurrency=4)
_MAX_PROMPT_LENGTH = 4096

_HITS_CTE = """asked AS (SELECT DISTINCT question_id, question, embedding FROM questions),
hits AS (
    SELECT question_id, question, hit.*,
        (row_number() OVER (PARTITION BY question_id ORDER BY distance, passage_id))::int AS rank
    FROM (SELECT * FROM asked WHERE embedding IS NOT NULL) AS q, LATERAL (
        SELECT passage_id, source, chunk,
            list_distance(q.embedding::double[], passages.embedding::double[]) ** 2 AS distance
        FROM passages) AS hit
    QUALIFY rank <= 3)"""


def _load_persona(spark: SparkSession, data_dir: str) -> str:
    return load_catalog(spark, data_dir, templates=False).persona("serving")


def _load_question_vectors(
    spark: SparkSession, data_dir: str, index: PassageIndex
) -> DataFrame:
    questions = load(spark, data_dir, "questions")
    return retrieval.deduplicate_questions(
        questions.select("question_id", "embedding"), index
    )


def route_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the questions and use keyword matching to flag those that need retrieved context."""
    return retrieval.route(
        load(spark, data_dir, "questions").select("question_id", "question")
    )


ROUTE_QUESTIONS_SQL = f"""
SELECT *, {sql.IS_ROUTED} AS routed
FROM (SELECT DISTINCT question_id, {sql.strip("question")} AS question FROM questions)
WHERE question <> ''"""


def keyword_routing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the questions that match each keyword, and those that match only that keyword."""
    return retrieval.count_keyword_matches(load(spark, data_dir, "questions"))


KEYWORD_ROUTING_REPORT_SQL = f"""
WITH matches AS (
    SELECT keyword, question_id, count(*) OVER (PARTITION BY question_id) AS n_keywords
    FROM (SELECT unnest({sql.KEYWORDS}) AS keyword)
    LEFT JOIN (SELECT DISTINCT question_id, question FROM questions)
        ON contains(lower(question), keyword))
SELECT keyword, count(question_id) AS n_questions,
    count(question_id) FILTER (n_keywords = 1) AS n_only
FROM matches GROUP BY keyword"""


def nearest_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact three nearest passages for each question, with their text and source."""
    index = stored_index(spark, data_dir)
    hits = explode_ranked_neighbors(
        index.search(_load_question_vectors(spark, data_dir, index))
    )
    return hits.select(
        "question_id", "rank", "passage_id", "distance", "source", "chunk"
    )


NEAREST_PASSAGES_SQL = f"""
WITH {_HITS_CTE} SELECT question_id, rank, passage_id, distance, source, chunk FROM hits"""


def approx_nearest_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three approximate nearest passages per question, much more cheaply than exact search."""
    index = PassageIndex(
        load(spark, data_dir, "passages").select("passage_id", "embedding")
    )
    hits = explode_ranked_neighbors(
        index.search_approximately(_load_question_vectors(spark, data_dir, index))
    )
    return hits.select("question_id", "rank", "passage_id", "distance")


def assemble_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each question's source-labelled context from its deduplicated nearest passages."""
    index = stored_index(spark, data_dir)
    return retrieval.with_context(_load_question_vectors(spark, data_dir, index), index)


ASSEMBLE_CONTEXT_SQL = f"""
WITH {_HITS_CTE},
cited AS (
    SELECT question_id, rank, '[Source: ' || source || ']' || chr(10) || chunk AS part FROM hits
    QUALIFY rank = min(rank) OVER (PARTITION BY question_id, chunk))
SELECT question_id, count(part)::int AS n_passages,
    coalesce(string_agg(part, chr(10) || chr(10) ORDER BY rank), '') AS context
FROM asked LEFT JOIN cited USING (question_id) GROUP BY question_id"""


def source_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retrieval hits and never-retrieved passages for each indexed document."""
    questions = load(spark, data_dir, "questions")
    return retrieval.usage_by_source(questions, load(spark, data_dir, "passages"))


SOURCE_USAGE_SQL = f"""
WITH {_HITS_CTE}
SELECT passages.source, count(DISTINCT passage_id) AS n_passages,
    count(*) FILTER (question_id IS NULL) AS n_unused, count(question_id) AS n_hits,
    count(DISTINCT question_id) AS n_questions, avg(distance) AS avg_distance
FROM passages LEFT JOIN hits USING (passage_id) GROUP BY passages.source"""


def knowledge_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 100 routed questions farthest from any passage, to reveal documentation gaps."""
    questions = load(spark, data_dir, "questions")
    return retrieval.rank_knowledge_gaps(questions, load(spark, data_dir, "passages"))


KNOWLEDGE_GAPS_SQL = f"""
WITH {_HITS_CTE}
SELECT (row_number() OVER (ORDER BY distance DESC, question_id))::int AS rank,
    question_id, question, passage_id, distance
FROM hits WHERE hits.rank = 1 AND {sql.IS_ROUTED} ORDER BY 1 LIMIT 100"""


def prompt_token_budget(
    spark: SparkSession, data_dir: str, vocabulary: tokens.Vocabulary | None = None
) -> DataFrame:
    """Check whether each prompt, with retrieved context, leaves enough tokens for the response."""
    index = stored_index(spark, data_dir)
    persona = _load_persona(spark, data_dir)
    questions = retrieval.route(load(spark, data_dir, "questions"), index=index)
    prompts = retrieval.with_prompt(
        questions.withColumn("routed", F.lit(True)), index, persona
    )
    token_counts = tokens.with_budget(
        prompts, vocabulary or tokens.default_vocabulary()
    )
    return token_counts.select("question_id", "n_tokens", "fits")


def answer_questions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_model: ModelLoader = QuotingModel,
) -> DataFrame:
    """Answer every question using the stored index, and write the prompts and answers."""
    return answering.answer_questions(
        load(spark, data_dir, "questions"),
        stored_index(spark, data_dir),
        output or create_scratch_folder(spark, "answers"),
        _load_persona(spark, data_dir),
        load_model,
    )


def refresh_answers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate an index update: answer, add passages, then regenerate stale and failed answers.

    The first run searches the document passages that have a stored vector, with a model that hangs
    on long prompts. The second also searches the `passages` table. Each response identifies its run.
    """
    output, persona = output or create_scratch_folder(spark, "answers"), _load_persona(
        spark, data_dir
    )
    questions = load(spark, data_dir, "questions")
    chunks = spread_passages(load(spark, data_dir, "knowledge_files"))
    embedded_chunks = load(spark, data_dir, "knowledge_vectors").join(
        chunks, list(PASSAGE_KEY)
    )
    sources = [
        embedded_chunks.withColumnRenamed("vector_id", "passage_id"),
        load(spark, data_dir, "passages"),
    ]
    initial_passages, new_passages = (
        df.select(
            F.lit(origin).alias("origin"), "passage_id", "source", "chunk", "embedding"
        )
        for origin, df in enumerate(sources)
    )
    initial_index = PassageIndex(
        checkpoint(initial_passages), key=["origin", "passage_id"]
    )
    routed = retrieval.route(questions, index=initial_index)
    # Searching an index too large to broadcast already materializes the questions.
    if initial_index.is_broadcast:
        routed = checkpoint(routed)

    def generate_answers(index: PassageIndex, model: StallingModel) -> DataFrame:
        load_model = Tagged(lambda: model, "stalling stand-in")
        return answering.answer_questions(
            routed,
            index,
            output,
            persona,
            load_model,
            settings=_SHORT_TIMEOUT_SERVING,
            already_routed=True,
        )

    initial_answers = generate_answers(
        initial_index, StallingModel(1, _MAX_PROMPT_LENGTH)
    )
    refreshed_answers = generate_answers(
        initial_index.extended(new_passages), StallingModel(2)
    )
    first_responses = initial_answers.select(
        "question_id", F.col("response").alias("first_response")
    )
    return first_responses.join(refreshed_answers.drop("routed"), "question_id")


def answer_from_documents(
    spark: SparkSession,
    data_dir: str,
    load_encoder: EncoderLoader = HashingEncoder,
    load_model: ModelLoader = QuotingModel,
) -> DataFrame:
    """Answer raw questions from raw documents end to end, embedding both with the same encoder."""
    return answering.answer_from_documents(
        load(spark, data_dir, "knowledge_files"),
        load(spark, data_dir, "questions"),
        _load_persona(spark, data_dir),
        load_encoder,
        load_model,
    ).select("question_id", "routed", "context", "response")
