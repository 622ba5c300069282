"""Batch inference over tables of prompts and questions with a caller-supplied model.

Generation is by far the most expensive step, so responses are persisted incrementally, each with a
tag for its model and settings and a hash of its prompt. A rerun on the same path generates only
missing or stale responses, and returns only those requested in that run.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from briefsmith.functions import prompts
from briefsmith.functions.draws import random_index
from briefsmith.functions.labels import RETRIEVAL_KEYWORDS
from briefsmith.functions.text import PASSAGE_LENGTH, strip
from briefsmith.jobs import knowledge
from briefsmith.operators import inference, responses, retrieval
from briefsmith.operators.inference import SERVING, EncoderLoader, ModelLoader, Settings
from briefsmith.operators.neighbors import TOP_K, PassageIndex
from briefsmith.runtime import filesystem
from briefsmith.runtime.frames import save
from briefsmith.runtime.scratch import checkpoint, materialize_partitioned
from briefsmith.runtime.session import parallelism
from briefsmith.sources.store import BatchTable

ANSWER_COLUMNS = ("question_id", "routed", "prompt", "response")

# Each wave of requests is committed as one batch, so an interruption loses at most one wave.
WAVE_ROWS_PER_CORE = 20_000

_RESPONSES = "question_id bigint, response string, failed boolean, model string, prompt_hash bigint"


def _responses_table(spark: SparkSession, path: str) -> BatchTable:
    return BatchTable(spark, path, _RESPONSES, key=["question_id"])


def answers_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the table that `answer_questions` maintains at `path`."""
    return BatchTable(
        spark, path, f"{_RESPONSES}, routed boolean, prompt string", ["question_id"]
    )


def _prepare_prompts(requests: DataFrame) -> DataFrame:
    """Add prompt hashes and checkpoint the requests so that prompts are computed only once."""
    keys = {
        "question_id": F.col("question_id").cast("bigint"),
        "prompt_hash": F.xxhash64("prompt"),
    }
    return checkpoint(requests.withColumns(keys))


def _fill_in(
    table: BatchTable,
    requests: DataFrame,
    load_model: ModelLoader,
    settings: Settings,
    retry_failed: bool,
    extract: Callable[[Column], Column] = strip,
    wave_rows: int | None = None,
) -> None:
    """Generate and upsert responses for prepared requests with none for this model and prompt."""
    pending = requests.withColumn(
        "model", F.lit(inference.model_tag(load_model, settings))
    )
    existing = table.look_up(requests)
    if table.next_batch():
        valid = existing.filter("NOT failed") if retry_failed else existing
        pending = checkpoint(
            pending.join(valid, ["question_id", "model", "prompt_hash"], "anti")
        )
    n_pending = pending.count()
    n_batches = math.ceil(
        n_pending / (wave_rows or parallelism(table.spark) * WAVE_ROWS_PER_CORE)
    )
    pending = pending.withColumn(
        "wave", random_index(max(n_batches, 1), "wave", ["question_id"])
    )
    if n_batches > 1:
        pending = materialize_partitioned(pending, "wave")
    for i in range(n_batches):
        batch = inference.spread_out(
            pending.filter(F.col("wave") == i), n_pending // n_batches
        )
        generated = inference.with_response(batch, load_model, settings, extract)
        table.write(generated.select(*existing.columns))


def generate_responses(
    requests: DataFrame,
    path: str,
    load_model: ModelLoader,
    settings: Settings = SERVING,
    wave_rows: int | None = None,
    retry_failed: bool = False,
    extract: Callable[[Column], Column] = strip,
) -> DataFrame:
    """Complete the `prompt` of each distinct `question_id`; return `response` and `failed`."""
    table = _responses_table(requests.sparkSession, path)
    requests = _prepare_prompts(requests)
    _fill_in(table, requests, load_model, settings, retry_failed, extract, wave_rows)
    return table.look_up(requests).select("question_id", "response", "failed")


def evaluate_models(
    questions: DataFrame,
    output: str,
    load_base: ModelLoader | None,
    load_tuned: ModelLoader | None,
    retry_failed: bool = True,
    settings: Sequence[Settings] = (
        inference.BASE_EVALUATION,
        inference.TUNED_EVALUATION,
    ),
) -> DataFrame:
    """Run both models on each question and write their responses side by side.

    Pass None to skip an unavailable model. This lets the base model run before fine-tuning; a later
    run with the same `output` joins its stored responses with the tuned model's. Rerunning with a
    retrained model regenerates only that model's responses.
    """
    numbered = responses.side_by_side(questions)
    prompt = prompts.evaluation_prompt("question").alias("prompt")
    comparison = requests = _prepare_prompts(
        numbered.select("question_id", "example_no", prompt)
    )
    join_keys = ["question_id", "prompt_hash"]
    for name, loader, model_settings in zip(
        responses.MODELS, (load_base, load_tuned), settings
    ):
        table = _responses_table(questions.sparkSession, filesystem.join(output, name))
        if loader:
            _fill_in(
                table, requests, loader, model_settings, retry_failed, prompts.reply
            )
        predictions = table.read().select(
            *join_keys, F.col("response").alias(f"{name}_response")
        )
        comparison = comparison.join(predictions, join_keys, "left")
    return save(comparison.drop("prompt_hash"), filesystem.join(output, "side_by_side"))


def score_responses(
    examples: DataFrame, output: str, load_model: ModelLoader
) -> DataFrame:
    """Generate a response for each example's prompt and compute ROUGE-L against its reference.

    Examples without a response header are skipped. Writes `graded` and per-split `mean_score`.
    """
    eval_examples = examples.filter(F.col("text").contains(prompts.RESPONSE_HEADER))
    prompt = F.concat(prompts.lead("text"), F.lit(f"{prompts.RESPONSE_HEADER}\n"))
    predictions = generate_responses(
        eval_examples.select(
            F.col("example_id").alias("question_id"), prompt.alias("prompt")
        ),
        filesystem.join(output, "replies"),
        load_model,
        inference.TUNED_EVALUATION,
        retry_failed=True,
        extract=prompts.reply,
    )
    joined = eval_examples.join(
        predictions, F.col("example_id") == F.col("question_id")
    ).select(
        "example_id",
        "split",
        "response",
        prompts.extract_response("text").alias("expected"),
    )
    scored = save(responses.with_rouge_l(joined), filesystem.join(output, "graded"))
    mean_scores = scored.groupBy("split").agg(
        F.count("*").alias("n_examples"), F.avg("score").alias("mean_score")
    )
    save(mean_scores, filesystem.join(output, "mean_score"))
    return scored


def store_answers(
    routed: DataFrame,
    index: PassageIndex | None,
    table: BatchTable,
    persona: str,
    load_model: ModelLoader,
    load_encoder: EncoderLoader | None = None,
    settings: Settings = SERVING,
    retry_failed: bool = True,
) -> DataFrame:
    """Upsert missing or stale answers for routed questions, and return the prepared requests."""
    with_prompts = _with_prompt(routed, index, persona, load_encoder)
    requests = _prepare_prompts(with_prompts.select("question_id", "routed", "prompt"))
    _fill_in(table, requests, load_model, settings, retry_failed)
    return requests


def answer_questions(
    questions: DataFrame,
    index: PassageIndex | None,
    path: str,
    persona: str,
    load_model: ModelLoader,
    load_encoder: EncoderLoader | None = None,
    settings: Settings = SERVING,
    keywords: Sequence[str] = RETRIEVAL_KEYWORDS,
    retry_failed: bool = True,
    already_routed: bool = False,
) -> DataFrame:
    """Route questions, retrieve context, generate responses and return the stored answers.

    The model is called only when the answer at `path` is missing, failed, or came from a different
    model or prompt (e.g. after an index update). Questions must have an `embedding` column unless
    an encoder is provided. Without an index, all questions are answered without context. To reuse
    a `retrieval.route` result across runs, pass it as `questions` with `already_routed=True`.
    """
    table = answers_table(questions.sparkSession, path)
    routed = (
        questions if already_routed else retrieval.route(questions, keywords, index)
    )
    requests = store_answers(
        routed, index, table, persona, load_model, load_encoder, settings, retry_failed
    )
    return table.look_up(requests).select(*ANSWER_COLUMNS)


def answer_from_documents(
    documents: DataFrame,
    questions: DataFrame,
    persona: str,
    load_encoder: EncoderLoader,
    load_model: ModelLoader,
    settings: Settings = SERVING,
    keywords: Sequence[str] = RETRIEVAL_KEYWORDS,
    passage_length: int = PASSAGE_LENGTH,
    k: int = TOP_K,
) -> DataFrame:
    """Build a new index of the documents and answer the questions, using one encoder for both."""
    passages = checkpoint(
        knowledge.embedded_passages(documents, load_encoder, passage_length)
    )
    index = PassageIndex(passages, knowledge.PASSAGE_KEY, k)
    routed = retrieval.route(questions.select("question_id", "question"), keywords)
    with_prompts = _with_prompt(routed, index, persona, load_encoder)
    return inference.with_response(with_prompts, load_model, settings)


def _with_prompt(
    routed: DataFrame,
    index: PassageIndex | None,
    persona: str,
    load_encoder: EncoderLoader | None,
) -> DataFrame:
    # Repartition only raw text. Input with embeddings is already large enough to parallelize well.
    if load_encoder is not None:
        routed = inference.spread_out(routed, routed.count())
        search_query = F.when(F.col("routed"), F.col("question"))
        routed = routed.withColumn(
            "embedding", inference.embed(search_query, load_encoder)
        )
    return retrieval.with_prompt(routed, index, persona)
