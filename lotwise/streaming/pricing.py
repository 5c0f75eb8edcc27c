"""Streaming inference for price requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.models.price_model import screened
from lotwise.plans.pricing import MODEL_FOLDER, saved_model
from lotwise.sources.outputs import JobOutput
from lotwise.sources.tables import stream_table
from lotwise.storage import TempCheckpoints, exists
from lotwise.streaming.running import run_stream

PREDICTION_SCHEMA = {
    "request_id": "bigint",
    "rejected": "boolean",
    "predicted_log": "double",
    "predicted_price": "double",
}


def stream_price_requests(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score requests and append exactly one row per request to ``answers``, even for late or duplicate requests.

    If no saved ``model`` path is given, the first run trains a model and later runs reuse it.
    """
    job_output = JobOutput(spark, output)
    if not model and exists(spark, job_output.path("progress/requests")):
        model = job_output.path(MODEL_FOLDER)
    price_model = saved_model(source, job_output, model)

    def score_batch(batch_df: DataFrame, _: int) -> None:
        requests_df = screened(batch_df)
        job_output.append_table(
            "rejected_requests",
            requests_df.filter(F.col("reason").isNotNull()),
            ["request_id"],
        )
        with TempCheckpoints() as checkpoints:
            job_output.append_table(
                "answers",
                checkpoints.keep(price_model.answer(requests_df)),
                ["request_id"],
            )

    stream_df = stream_table(spark, source, "price_requests", files_per_batch)
    run_stream(stream_df, score_batch, job_output, "requests", every)
    return job_output.read("answers", PREDICTION_SCHEMA)
