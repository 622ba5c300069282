"""An interpolated n-gram language model, stored as a table of counts by context and token.

A token's contexts are the previous three, two, one and zero tokens. At the start of a response,
each distinct prompt token (a cue) is paired with the previous two tokens to form an extra context,
which conditions the opening of the report on the prompt. The prediction is a weighted mean over
the contexts found in the table, smoothed with a small uniform floor over the vocabulary.

Training is an aggregation and scoring is a join, so both cover all tokens and give the same results
on any cluster. The model needs no GPU and is useful for validating and comparing corpora.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from briefsmith.functions.draws import SEED
from briefsmith.functions.prompts import RESPONSE_HEADER
from briefsmith.learning import tallies
from briefsmith.learning.tallies import CUE_KIND, KIND_SHIFT, TOKEN_BITS
from briefsmith.operators.tokens import Vocabulary
from briefsmith.runtime.bounded import look_up
from briefsmith.runtime.scratch import checkpoint

COUNTS_SCHEMA = "context bigint, token int, n double"
RANK = 16
PASSES = 4

# Interpolation weights by context kind: 0 to 3 history tokens, then a cue. The floor has weight 1.
KIND_WEIGHTS = (8.0, 64.0, 512.0, 4096.0, 4096.0)

# Most cues are uninformative, so each is downweighted by its top token's probability to this power.
CUE_SHARPNESS = 8

_FLOOR, _ANY_TOKEN = -1, -1
_PAIRS_PER_BLOCK = 2_000_000


def response_marker(vocabulary: Vocabulary) -> int:
    """Return the token that marks the start of a response: the second to last of its header."""
    if vocabulary.size >= 1 << TOKEN_BITS:
        raise ValueError("The vocabulary has too many ids to be packed into contexts")
    return vocabulary.processor().encode(f"\n{RESPONSE_HEADER}")[-2]


def _context(kind: int, n_tokens: int) -> Column:
    """Pack `kind` and the last `n_tokens` of an event's `history` into a context key."""
    return F.col("history") % (1 << TOKEN_BITS * n_tokens) + (kind << KIND_SHIFT)


def _explode_contexts(event_counts: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode events to one row per `context`. `place` is the cue index, negative for n-grams."""
    kinds = F.lit(list(range(CUE_KIND)))
    sources = F.concat(kinds, F.coalesce("cues", F.array().cast("array<int>")))
    source = F.col("source").cast("bigint")
    cue_index = F.col("place") - CUE_KIND
    context = F.when(
        cue_index >= 0, _context(CUE_KIND, 2) + F.shiftleft(source + 1, 2 * TOKEN_BITS)
    )
    for kind in range(CUE_KIND):
        context = context.when(source == kind, _context(kind, kind))
    return (
        event_counts.select("*", F.posexplode(sources).alias("place", "source"))
        .withColumns({"context": context, "place": cue_index})
        .select("context", *columns)
    )


def count_events(
    examples: DataFrame, vocabulary: Vocabulary, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count how often each `token` follows each `history` in `token_ids`, as `n`, with its `cues`.

    Counts are aggregated per batch, so an event may appear in several rows.
    """
    marker, group_cols = response_marker(vocabulary), list(group_cols)

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = {name: batch[name] for name in group_cols} | {
                "_batch": np.zeros(len(batch), bool)
            }
            indexed = pa.table({**keys, "_row": np.arange(len(batch))})
            groups = indexed.group_by(list(keys), use_threads=False).aggregate(
                [("_row", "list")]
            )
            for group_index, rows in enumerate(groups["_row_list"]):
                for counts in tallies.tally(
                    batch["token_ids"].take(rows.values), marker
                ):
                    key_arrays = [
                        pa.repeat(groups[name][group_index], len(counts))
                        for name in group_cols
                    ]
                    yield pa.record_batch(
                        [*key_arrays, *counts.columns],
                        [*group_cols, *counts.column_names],
                    )

    schema = StructType(
        [*examples.select(*group_cols).schema, *from_arrow_schema(tallies.SCHEMA)]
    )
    return examples.select(*group_cols, "token_ids").mapInArrow(
        count_per_batch, schema.toNullable()
    )


def fit(event_counts: DataFrame, base_model: DataFrame | None = None) -> DataFrame:
    """Fit a model on the event counts, adding to the counts of `base_model` if given."""
    n = F.coalesce(F.get("cue_counts", F.col("place")), "n").alias("n")
    counts = _explode_contexts(event_counts, "token", n)
    all_counts = counts if base_model is None else counts.unionByName(base_model)
    return all_counts.groupBy("context", "token").agg(
        F.sum("n").cast("double").alias("n")
    )


def fit_adapters(
    base_model: DataFrame,
    event_counts: DataFrame,
    rank: int = RANK,
    max_iter: int = PASSES,
    seed: int = SEED,
) -> tuple[DataFrame, DataFrame]:
    """Fit low-rank adapters on a frozen `base_model`; return the adapters and the merged model.

    Further training would increase each log count. That context-by-token matrix of deltas is
    approximated by two low-rank factors, using MLlib's alternating least squares (ALS).
    """
    join_keys = ["context", "token"]
    base_log_count = F.log1p(F.zeroifnull("n"))
    deltas = checkpoint(
        fit(event_counts)
        .withColumnRenamed("n", "n_new")
        .join(base_model, join_keys, "left")
        .select(
            *join_keys,
            F.hash("context").alias("row"),
            base_log_count.alias("before"),
            (F.log1p(F.zeroifnull("n") + F.col("n_new")) - base_log_count).alias(
                "change"
            ),
        )
    )
    n_pairs = deltas.count()
    if not n_pairs:
        empty_factors = F.array().cast("array<float>").alias("features")
        return (
            deltas.select(
                F.lit("").alias("side"), F.col("row").alias("id"), empty_factors
            ),
            base_model,
        )
    # ALS seeds its factors per block, so the block count depends on the data, not the cluster.
    n_blocks = n_pairs // _PAIRS_PER_BLOCK + 2
    als_cols = {"userCol": "row", "itemCol": "token", "ratingCol": "change"}
    als = ALS(rank=rank, maxIter=max_iter, regParam=0.01, seed=seed, **als_cols)
    als_model = als.setNumBlocks(n_blocks).fit(deltas)
    factors = {"context": als_model.userFactors, "token": als_model.itemFactors}
    context_factors, token_factors = (
        df.select(F.lit(name).alias("side"), "*") for name, df in factors.items()
    )

    merged_count = F.expm1(F.col("before") + F.greatest("prediction", F.lit(0.01)))
    tuned = als_model.transform(deltas).select(*join_keys, merged_count.alias("n"))
    return context_factors.union(token_factors), tuned.union(
        base_model.join(deltas, join_keys, "left_anti")
    )


def _masses(model: DataFrame) -> DataFrame:
    """Return the unnormalized `mass` by context and token, with context totals as `_ANY_TOKEN`."""
    kind = F.shiftright("context", KIND_SHIFT).cast("int")
    confidence = F.when(
        kind == CUE_KIND, (F.max("n") / F.sum("n")) ** CUE_SHARPNESS
    ).otherwise(1)
    weight = (F.get(F.lit(list(KIND_WEIGHTS)), kind) * confidence).alias("weight")
    totals = checkpoint(model.groupBy("context").agg(weight, F.sum("n").alias("total")))
    # Every token looks up the floor, so treat it as the most frequent context.
    floor = totals.agg(
        F.lit(_FLOOR), F.lit(1.0), F.coalesce(F.max("total"), F.lit(1.0))
    )
    context_masses = totals.union(floor).select(
        "context", F.lit(_ANY_TOKEN), "weight", "total"
    )
    mass = (F.col("weight") * F.col("n") / F.col("total")).alias("mass")
    pairs = look_up(model, totals, ["context"], weight="total")
    return pairs.select("context", "token", mass, "n").union(context_masses)


def _cued_nats(cued: pa.Array) -> pa.Array:
    """Sum the cross-entropy of each row's predictions, which differ by cues. Nulls stay null."""
    nats = np.zeros(len(cued))
    is_null = cued.is_null().to_numpy(zero_copy_only=False)
    for row_index, row in zip(np.flatnonzero(~is_null), cued.drop_null()):
        side, cue_index, mass = (
            field.to_numpy() for field in row["cue_masses"].values.flatten()
        )
        masses = np.zeros((2, row["n_cues"].as_py()))
        masses[side, cue_index] = mass
        members, n = row["members"].as_py(), row["n"].as_py()
        token_mass, total_mass = (
            tallies.sum_over_cues(members, n, values) for values in masses
        )
        nats[row_index] = np.log(
            (row["whole"].as_py() + total_mass) / (row["own"].as_py() + token_mass)
        ).sum()
    return pa.array(nats, mask=is_null)


def compute_losses(
    event_counts: DataFrame, model: DataFrame, vocabulary: Vocabulary, group_col: str
) -> DataFrame:
    """Return the predicted token count `n_tokens` and total cross-entropy `nats` per `group_col`.

    `event_counts` is read more than once and must be materialized so that its rows stay the same.
    """
    keyed_events = event_counts.withColumn(
        "event", F.xxhash64("token", "history", "cues")
    )
    distinct_events = keyed_events.select(
        "event", "token", "history", "cues"
    ).distinct()
    cue_index, mass = F.col("place"), F.col("mass")
    # Attach the floor lookup to the empty context, which every event has exactly once.
    with_floor = F.when(cue_index == -CUE_KIND, F.array("context", F.lit(_FLOOR)))
    lookup_keys = (
        _explode_contexts(distinct_events, "event", "token", "place")
        .withColumn("context", F.explode(with_floor.otherwise(F.array("context"))))
        .withColumn("token", F.explode(F.array("token", F.lit(_ANY_TOKEN))))
    )
    is_total = F.col("token") == _ANY_TOKEN
    token_mass = (
        F.zeroifnull(F.sum(F.when((cue_index < 0) & ~is_total, mass)))
        + 1 / vocabulary.size
    )
    cue_mass = F.struct(is_total.cast("int").alias("side"), cue_index, mass)
    event_masses = (
        look_up(lookup_keys, _masses(model), ["context", "token"], weight="n")
        .groupBy("event")
        .agg(
            token_mass.alias("own"),
            F.sum(F.when((cue_index < 0) & is_total, mass)).alias("whole"),
            F.collect_list(F.when(cue_index >= 0, cue_mass)).alias("cue_masses"),
        )
    )

    uncued_events = (
        keyed_events.where(F.col("cues").isNull())
        .groupBy(group_col, "event")
        .agg(F.sum("n").alias("n"))
    )
    n_cues = F.array_size("cues").alias("n_cues")
    cued_events = keyed_events.where(F.col("cues").isNotNull()).select(
        group_col, "event", "n", n_cues, "members"
    )
    udf_input = F.struct("n", "n_cues", "members", "own", "whole", "cue_masses")
    cued_nats = F.arrow_udf(_cued_nats, "double")(
        F.when(F.col("members").isNotNull(), udf_input)
    )
    nats = F.coalesce(cued_nats, F.col("n") * F.log(F.col("whole") / F.col("own")))
    return (
        uncued_events.unionByName(cued_events, allowMissingColumns=True)
        .join(event_masses, "event")
        .select(group_col, "n", nats.alias("nats"))
        .groupBy(group_col)
        .agg(F.sum("n").alias("n_tokens"), F.sum("nats").alias("nats"))
    )
