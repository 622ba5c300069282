"""Streaming jobs for fine-tuning output: trainer logs and model responses.

State grows with the number of log entries and questions seen. Streams opened by `runner` keep it
in RocksDB and use changelog checkpointing to persist only each batch's changes.
"""

from pyspark.sql import DataFrame

from briefsmith.operators import responses, training_log
from briefsmith.streaming.runner import StreamJob, build_upsert_job


def loss_monitor(log: DataFrame, path: str) -> StreamJob:
    """Maintain one status row per training run."""
    return build_upsert_job(training_log.run_status(log), path, key=["run_id"])


def response_pairs(outputs: DataFrame, path: str) -> StreamJob:
    """Upsert the latest base and tuned responses for each question once both exist.

    Unpaired responses remain in streaming state, which holds one response per model and
    question regardless of the number of attempts.
    """
    id_columns = [f"{model}_output_id" for model in responses.MODELS]
    return build_upsert_job(
        responses.latest_by_model(outputs).dropna(subset=id_columns),
        path,
        key=["question_id"],
    )
