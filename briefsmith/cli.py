"""Command line: one subcommand per end-to-end job, and one that runs any named query."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from briefsmith.errors import BriefsmithError
from briefsmith.functions import labels
from briefsmith.functions.draws import SEED, SPLIT_WEIGHTS
from briefsmith.functions.text import PASSAGE_LENGTH
from briefsmith.jobs import answering, corpus, intake, knowledge, models, training
from briefsmith.learning import language_model
from briefsmith.learning.generation import make_model_loader, load_model
from briefsmith.operators import reviews, training_log
from briefsmith.operators.inference import SERVING, ModelLoader, Tagged
from briefsmith.operators.neighbors import TOP_K, PassageIndex
from briefsmith.operators.synthesis import Labelling
from briefsmith.operators.tokens import Vocabulary, default_vocabulary
from briefsmith.plans import named_queries
from briefsmith.runtime import filesystem
from briefsmith.runtime.frames import save
from briefsmith.runtime.scratch import checkpoint
from briefsmith.runtime.session import get_session
from briefsmith.sources.catalog import Catalog
from briefsmith.sources.corpus_files import read_examples
from briefsmith.sources.documents import read_documents
from briefsmith.streaming.assistant import answers, knowledge_uploads
from briefsmith.streaming.reviews import (
    category_quota,
    corpus_examples,
    daily_sentiment,
    review_profile,
)
from briefsmith.streaming.runner import read_table_stream, read_line_stream
from briefsmith.streaming.training import loss_monitor, response_pairs

logger = logging.getLogger(__name__)

Options = argparse.Namespace

_MAX_DISPLAY_ROWS = 60
_TAG_HELP = (
    "version of the loader's weights; stored replies under another tag are renewed"
)

# Each streaming job with the table whose rows it expects.
_STREAMS = {
    "corpus": ("reviews", corpus_examples),
    "review-profile": ("review_lines", review_profile),
    "daily-sentiment": ("reviews", daily_sentiment),
    "category-quota": ("reviews", category_quota),
    "answers": ("questions", answers),
    "knowledge-uploads": ("knowledge_uploads", knowledge_uploads),
    "loss-monitor": ("trainer_log", loss_monitor),
    "response-pairs": ("model_outputs", response_pairs),
}


def _show(frame: DataFrame) -> None:
    frame.show(_MAX_DISPLAY_ROWS, truncate=60)


def _load_catalog(options: Options) -> Catalog:
    if options.wording is None:
        return Catalog.built_in()
    return Catalog.from_json(Path(options.wording).read_text(encoding="utf-8"))


def _vocabulary(options: Options) -> Vocabulary:
    return (
        Vocabulary.from_file(options.vocabulary)
        if options.vocabulary
        else default_vocabulary()
    )


def _listed(spark: SparkSession, options: Options) -> DataFrame:
    return spark.createDataFrame(pa.table({"source": sorted(set(options.files))}))


def _open_index(spark: SparkSession, options: Options) -> PassageIndex | None:
    return options.index and knowledge.open_index(
        spark, options.index, options.passages
    )


def _tag_loader(load_model: ModelLoader, tag: str | None) -> ModelLoader:
    return Tagged(load_model, tag) if tag else load_model


def _serving_kwargs(options: Options) -> dict:
    settings = replace(SERVING, timeout_seconds=options.time_limit)
    return {"settings": settings, "keywords": options.keywords}


def _assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=")
    return name, value


def build_corpus(spark: SparkSession, options: Options) -> None:
    """Turn raw review files into train, val and test folders of examples."""
    weights = {name: float(weight) for name, weight in options.split_weights}
    built = corpus.build_corpus(
        spark,
        options.input_root,
        options.categories,
        options.output,
        _load_catalog(options),
        options.quota,
        options.seed,
        Labelling(options.topics, split_weights=weights),
    )
    _show(built.profile.orderBy("dimension", "label", "split"))


def profile_corpus(spark: SparkSession, options: Options) -> None:
    """Report a written split's size, balance and lengths, and show one example."""
    profile = corpus.profile_corpus(
        spark,
        options.corpus,
        options.output,
        options.split,
        options.strict,
        categories=options.categories,
    )
    _show(profile.summary.orderBy("dimension", "label"))


def prepare_training_set(spark: SparkSession, options: Options) -> None:
    """Tokenize the first examples of a training split and hold a tenth of them out."""
    lines = training.training_lines(spark, options.corpus, options.size, options.strict)
    training.prepare_training_set(
        lines, options.output, _vocabulary(options), options.size
    )


def finetune(spark: SparkSession, options: Options) -> None:
    """Fine-tune the small built-in language model on a prepared training set."""
    vocabulary = _vocabulary(options)
    examples = spark.read.parquet(filesystem.join(options.training_set, "examples"))
    train, held_out = (
        examples.filter(F.col("subset") == name) for name in ("train", "eval")
    )
    if options.base:
        base = load_model(spark, options.base)
    else:
        with_text = train.withColumn("text", vocabulary.decode("token_ids"))
        base = models.pretrain_base(
            with_text, vocabulary, filesystem.join(options.output, "base")
        )
    log = models.finetune(
        train, held_out, base, vocabulary, options.output, options.rank, options.passes
    )
    _show(training_log.run_summary(log))


def score(spark: SparkSession, options: Options) -> None:
    """Compute an exported model's loss on the validation and test splits of a corpus."""
    held_out = read_examples(spark, options.corpus, options.splits)
    _show(
        models.holdout_losses(
            held_out, load_model(spark, options.export), _vocabulary(options)
        )
    )


def evaluate(spark: SparkSession, options: Options) -> None:
    """Put questions to a base and a tuned model, now or one at a time, and pair the replies."""

    def loader(name: str | None, tag: str | None) -> ModelLoader | None:
        if name and "/" in name:
            return make_model_loader(spark, name, _vocabulary(options))
        return name and _tag_loader(pkgutil.resolve_name(name), tag)

    questions = spark.read.parquet(options.questions)
    base = loader(options.base, options.base_tag)
    tuned = loader(options.tuned, options.tuned_tag)
    _show(
        answering.evaluate_models(questions, options.output, base, tuned).orderBy(
            "example_no"
        )
    )


def build_index(spark: SparkSession, options: Options) -> None:
    """Cut the listed documents into passages, embed them and store them."""
    listed = _listed(spark, options)
    built = knowledge.build_index(
        listed,
        options.documents,
        options.output,
        options.encoder,
        options.passage_length,
    )
    _show(built.report.orderBy("source"))


def answer(spark: SparkSession, options: Options) -> None:
    """Answer questions against a stored index, renewing only outdated and failed answers."""
    stored = answering.answer_questions(
        spark.read.parquet(options.questions).select("question_id", "question"),
        _open_index(spark, options),
        options.output,
        _load_catalog(options).persona("serving"),
        _tag_loader(options.model, options.model_tag),
        options.encoder,
        **_serving_kwargs(options),
    )
    _show(stored.drop("prompt"))


def answer_from_documents(spark: SparkSession, options: Options) -> None:
    """Index the listed documents and answer questions in one run."""
    answered = answering.answer_from_documents(
        checkpoint(read_documents(_listed(spark, options), options.documents)),
        spark.read.parquet(options.questions),
        _load_catalog(options).persona("serving"),
        options.encoder,
        options.model,
        passage_length=options.passage_length,
        k=options.passages,
        **_serving_kwargs(options),
    )
    stored = save(answered, filesystem.join(options.output, "answers"))
    _show(stored.select("question_id", "routed", "response"))


def stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming job on the files in an inbox, resuming where it last stopped."""
    table, make_job = _STREAMS[options.job]
    if table == "review_lines":
        rows = read_line_stream(spark, options.inbox)
    else:
        rows = read_table_stream(spark, options.inbox, table)
    if make_job is corpus_examples:
        job = make_job(rows, options.output, _load_catalog(options))
    elif make_job is answers:
        index = _open_index(spark, options)
        persona = _load_catalog(options).persona("serving")
        loaders = (options.model, options.encoder)
        job = make_job(rows, options.output, index, persona, *loaders, options.keywords)
    else:
        job = make_job(rows, options.output)
    if options.every:
        job.start(processingTime=options.every).awaitTermination()
    else:
        _show(job.catch_up(spark))


def query(spark: SparkSession, options: Options) -> None:
    """Run a named query on a folder of tables."""
    run = named_queries()[options.name]
    if options.output is None:
        _show(run(spark, options.data))
        return
    writes = "output" in inspect.signature(run).parameters
    paths = {"output": filesystem.join(options.output, "written")} if writes else {}
    _show(
        save(
            run(spark, options.data, **paths), filesystem.join(options.output, "result")
        )
    )


# The options that several subcommands share.
_SHARED_OPTIONS = {
    "--output": {"required": True, "help": "folder to write to"},
    "--corpus": {
        "required": True,
        "help": "folder that holds train.jsonl and the other splits",
    },
    "--questions": {
        "required": True,
        "help": "Parquet table with question_id and question",
    },
    "--documents": {"required": True, "help": "folder of UTF-8 documents"},
    "--files": {
        "required": True,
        "nargs": "+",
        "help": "document names, or @file that lists them",
    },
    "--index": {"help": "output of build-index (default: answer without context)"},
    "--strict": {
        "action": "store_true",
        "help": "fail on lines that are not JSON objects",
    },
    "--wording": {"help": "JSON file of templates, phrases and personas"},
    "--vocabulary": {"help": "SentencePiece model file"},
    "--keywords": {
        "nargs": "+",
        "default": labels.RETRIEVAL_KEYWORDS,
        "help": "a question that contains one of these is given context",
    },
    "--passages": {
        "type": int,
        "default": TOP_K,
        "help": "passages to retrieve per question",
    },
    "--passage-length": {
        "type": int,
        "default": PASSAGE_LENGTH,
        "help": "characters per passage",
    },
    "--time-limit": {
        "type": float,
        "default": SERVING.timeout_seconds,
        "help": "seconds per call",
    },
    "--encoder": {
        "type": pkgutil.resolve_name,
        "default": "briefsmith.standins:HashingEncoder",
        "help": "module:name of a function that loads the encoder (default: a stand-in)",
    },
    "--model": {
        "type": pkgutil.resolve_name,
        "default": "briefsmith.standins:QuotingModel",
        "help": "module:name of a function that loads the model (default: a stand-in)",
    },
}


def _format_query_list() -> str:
    queries = sorted(named_queries().items())
    return "\n".join(
        f"{name}\n    {run.__doc__.splitlines()[0]}" for name, run in queries
    )


def parser() -> argparse.ArgumentParser:
    """The parser of all subcommands."""
    root = argparse.ArgumentParser(
        "briefsmith", description=__doc__, fromfile_prefix_chars="@"
    )
    commands = root.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *shared: str, **details) -> Callable:
        name = run.__name__.replace("_", "-")
        own = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, **details
        )
        own.set_defaults(run=run)
        for flag in shared:
            own.add_argument(flag, **_SHARED_OPTIONS[flag])
        return own.add_argument

    option = command(build_corpus, "--output", "--wording")
    option(
        "--input-root",
        required=True,
        help="folder with a subfolder of JSON lines per category",
    )
    option("--categories", nargs="+", default=intake.DEFAULT_CATEGORIES)
    option(
        "--quota",
        type=int,
        default=reviews.CATEGORY_QUOTA,
        help="lines to take per category",
    )
    option("--seed", type=int, default=SEED)
    pairs = {"nargs": "+", "type": _assignment}
    option("--topics", default=labels.TOPIC_RULES, metavar="KEYWORD=TOPIC", **pairs)
    option(
        "--split-weights",
        default=SPLIT_WEIGHTS.items(),
        metavar="SPLIT=WEIGHT",
        **pairs,
    )

    option = command(profile_corpus, "--corpus", "--output", "--strict")
    option("--split", default="train")
    option(
        "--categories", nargs="+", default=labels.CATEGORIES, help="names to look for"
    )

    option = command(
        prepare_training_set, "--corpus", "--output", "--vocabulary", "--strict"
    )
    option(
        "--size", type=int, default=training.TRAINING_EXAMPLES, help="examples to take"
    )

    option = command(finetune, "--output", "--vocabulary")
    option("--training-set", required=True, help="output of prepare-training-set")
    option(
        "--base",
        help="exported model to start from (default: one trained on the prompts)",
    )
    option("--rank", type=int, default=language_model.RANK, help="rank of the adapters")
    option("--passes", type=int, default=language_model.PASSES)

    option = command(score, "--corpus", "--vocabulary")
    option("--export", required=True, help="path of an exported model")
    option("--splits", nargs="+", default=["val", "test"])

    option = command(evaluate, "--questions", "--output", "--vocabulary")
    for flag in ("--base", "--tuned"):
        option(
            flag, help="module:name of a model loader, or the path of an exported model"
        )
        option(f"{flag}-tag", help=_TAG_HELP)

    command(
        build_index,
        "--documents",
        "--files",
        "--output",
        "--encoder",
        "--passage-length",
    )

    answer_options = ("--questions", "--output", "--wording", "--encoder", "--model")
    answer_options += ("--keywords", "--passages", "--time-limit")
    option = command(answer, "--index", *answer_options)
    option("--model-tag", help=_TAG_HELP)
    command(
        answer_from_documents,
        "--documents",
        "--files",
        "--passage-length",
        *answer_options,
    )

    shared = ("--output", "--wording", "--index", "--encoder", "--model")
    option = command(stream, *shared, "--keywords", "--passages")
    option("job", choices=_STREAMS)
    option(
        "--inbox",
        required=True,
        help="folder of Parquet files, or of raw lines by category",
    )
    option("--every", help="keep running at this interval, such as '1 minute'")

    option = command(
        query,
        epilog=_format_query_list(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    option(
        "name", choices=named_queries(), metavar="name", help="one of the queries below"
    )
    option("--data", required=True, help="folder of Parquet tables")
    option(
        "--output", help="folder that keeps the result and whatever the query writes"
    )
    return root


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit status."""
    options = parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.run(get_session(), options)
    except BriefsmithError as error:
        logger.error("%s", error)
        return 1
    return 0
