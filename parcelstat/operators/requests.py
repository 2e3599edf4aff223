"""Validation, scoring and retention texts for scoring requests."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from string import Formatter

import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelstat.functions.requests import with_request_checks
from parcelstat.operators.gbt import with_probability
from parcelstat.operators.trees import TreeEnsemble

HIGH_RISK_THRESHOLD = 0.5

# Fixed texts of the retention route.
NO_ACTION_TEXT = "No message planned: the order is likely to be rated well."
NOT_CONFIGURED_TEXT = "Message pending: this job ran without a text generator."
GENERATION_FAILED_TEXT = "Message pending: drafting failed, see the error column."

DEFAULT_PROMPT_TEMPLATE = """Draft a note to a buyer who may be unhappy with an order.

Basket: {items_count} item(s) for {total_order_value}, plus {total_freight_value} for shipping.
Journey: {actual_delivery_days} days, {delivery_diff_days} against the promised date (negative is early); delayed: {is_delayed}.
Estimated risk of a poor rating: {probability_percent}.

Apologise only if the parcel was late. Name one gesture that fits the basket, and stay under 60 words."""

PROMPT_FIELDS = (
    "probability_percent", "actual_delivery_days", "is_delayed", "delivery_diff_days",
    "items_count", "total_order_value", "total_freight_value",
)


def validate_requests(requests: DataFrame, body_col: str = "body") -> DataFrame:
    """Append ``is_valid``, ``errors`` and the nine parsed inputs (NULL when invalid)."""
    return with_request_checks(requests, body_col)


def score_requests(validated: DataFrame, model: TreeEnsemble | PipelineModel) -> DataFrame:
    """Append ``probability`` (unrounded), ``churn_probability`` (4 decimals, half up)
    and ``is_high_risk`` (unrounded probability >= 0.5); NULL for invalid rows."""
    scored = with_probability(model, validated)
    return (
        scored.withColumn("probability", F.when(F.col("is_valid"), F.col("probability")))
        .withColumn("churn_probability", F.round(F.col("probability"), 4))
        .withColumn("is_high_risk", F.col("probability") >= F.lit(HIGH_RISK_THRESHOLD))
    )


def percent_text(p: Column, decimals: int = 2) -> Column:
    """``p`` x 100 with exactly ``decimals`` decimals, rounded half up, and a '%'."""
    scaled = F.round(p.cast("decimal(38,18)") * F.lit(100), decimals).cast(f"decimal(38,{decimals})")
    return F.concat(scaled.cast("string"), F.lit("%"))


def _number_text(c: Column, whole: bool) -> Column:
    if whole:
        # Whole values print without a fraction; beyond the long range as plain text.
        return F.coalesce(c.try_cast("long").cast("string"), c.cast("string"))
    # Decimals print in plain notation, doubles from 1e7 or below 1e-3 would not; one fraction digit stays.
    plain = F.regexp_replace(c.try_cast("decimal(38,18)").cast("string"), r"(\.\d+?)0+$", "$1")
    return F.when((c == 0) | (F.abs(c) >= 1e-9), F.coalesce(plain, c.cast("string"))).otherwise(c.cast("string"))


def fill_template(template: str, values: dict[str, Column]) -> Column:
    """Fill ``{name}`` placeholders of ``template`` with columns, inside the JVM."""
    parts: list[Column] = []
    for literal, name, _spec, _conv in Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if name is not None:
            if name not in values:
                raise KeyError(f"template placeholder {{{name}}} has no value")
            parts.append(values[name])
    return F.concat(*parts) if parts else F.lit("")


def prompt_values(probability: Column) -> dict[str, Column]:
    """Texts of the prompt placeholders for a scored, valid request row."""
    return {
        "probability_percent": percent_text(probability),
        "actual_delivery_days": _number_text(F.col("actual_delivery_days"), False),
        "is_delayed": _number_text(F.col("is_delayed"), True),
        "delivery_diff_days": _number_text(F.col("delivery_diff_days"), False),
        "items_count": _number_text(F.col("items_count"), True),
        "total_order_value": _number_text(F.col("total_order_value"), False),
        "total_freight_value": _number_text(F.col("total_freight_value"), False),
    }


def retention_prompts(scored: DataFrame, template: str = DEFAULT_PROMPT_TEMPLATE) -> DataFrame:
    """``probability_percent`` and ``prompt`` for every valid high-risk row."""
    values = prompt_values(F.col("probability"))
    return scored.where(F.col("is_valid") & F.col("is_high_risk")).select(
        "*",
        values["probability_percent"].alias("probability_percent"),
        fill_template(template, values).alias("prompt"),
    )


Generator = Callable[[str], str]


def _generate_partition(generator_factory: Callable[[], Generator]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        generator = None
        for pdf in batches:
            texts, errors = [], []
            for prompt, text, error in zip(pdf["prompt"], pdf["retention_strategy"], pdf["error"]):
                if isinstance(prompt, str):
                    try:
                        if generator is None:
                            generator = generator_factory()
                        text, error = generator(prompt), None
                        if text is None:
                            raise ValueError("the generator returned no text")
                        text = str(text).strip()
                    except Exception as exc:  # one failed draft must not fail the job
                        text, error = GENERATION_FAILED_TEXT, f"{type(exc).__name__}: {exc}"
                texts.append(text)
                errors.append(error)
            yield pdf.drop(columns=["prompt"]).assign(retention_strategy=texts, error=errors)

    return run


def _generated(prompted: DataFrame, generator_factory: Callable[[], Generator]) -> DataFrame:
    """Puts the generator's texts and errors in place where there is a ``prompt``."""
    schema = T.StructType([f for f in prompted.schema.fields if f.name != "prompt"])
    return prompted.mapInPandas(_generate_partition(generator_factory), schema)


def attach_retention(
    scored: DataFrame,
    generator_factory: Callable[[], Generator] | None = None,
    template: str = DEFAULT_PROMPT_TEMPLATE,
) -> DataFrame:
    """Add ``retention_strategy`` and ``error`` to scored requests.

    Low risk gets the fixed no-action text; without a generator, high risk
    gets the not-configured notice (both in the JVM).  With a generator, all
    rows pass Python once (``mapInPandas``), where the generator is built once
    per partition and called for valid high-risk rows only; a failing call
    leaves a fallback text and the exception in ``error``.  Invalid rows keep
    NULL text and carry their validation errors.
    """
    text = (
        F.when(~F.col("is_valid"), F.lit(None).cast("string"))
        .when(F.col("is_high_risk"), F.lit(NOT_CONFIGURED_TEXT))
        .otherwise(F.lit(NO_ACTION_TEXT))
    )
    error = F.when(~F.col("is_valid"), F.array_join(F.col("errors"), "; "))
    routed = scored.withColumn("retention_strategy", text).withColumn("error", error)
    if generator_factory is None:
        return routed
    prompt = F.when(F.col("is_valid") & F.col("is_high_risk"), fill_template(template, prompt_values(F.col("probability"))))
    # Responses need few columns, so only these travel.
    needed = [c for c in ("request_id", "order_id", "churn_probability", "is_high_risk", "is_valid", "retention_strategy", "error") if c in routed.columns]
    return _generated(routed.select(*needed, prompt.alias("prompt")), generator_factory)


def drafted_messages(scored: DataFrame, generator_factory: Callable[[], Generator],
                     template: str = DEFAULT_PROMPT_TEMPLATE) -> DataFrame:
    """The valid high-risk rows with the generator's text as ``retention_strategy``, or a fixed text and the ``error``."""
    nothing = F.lit(None).cast("string")
    risky = scored.where(F.col("is_valid") & F.col("is_high_risk")).select(
        "*", fill_template(template, prompt_values(F.col("probability"))).alias("prompt"),
        nothing.alias("retention_strategy"), nothing.alias("error"),
    )
    return _generated(risky, generator_factory)


RESPONSE_COLUMNS: Sequence[str] = (
    "request_id", "order_id", "churn_probability", "is_high_risk", "retention_strategy", "status", "error",
)


def responses(with_text: DataFrame) -> DataFrame:
    """The response columns: status 'success' for valid rows, 'error' otherwise."""
    status = F.when(F.col("is_valid"), F.lit("success")).otherwise(F.lit("error"))
    return with_text.select(
        "request_id",
        "order_id",
        "churn_probability",
        "is_high_risk",
        "retention_strategy",
        status.alias("status"),
        "error",
    )


def template_drafter() -> Generator:
    """An offline drafter that writes an offer from the prompt's own facts.

    It stands in for a hosted text model where none is reachable, and keeps
    the generation path (per-partition set-up, per-row call, error capture)
    exercised end to end.
    """
    def draft(prompt: str) -> str:
        facts = [line.rstrip(".") for line in prompt.splitlines() if ": " in line]
        detail = facts[0] if facts else "your last order"
        return (
            f"  We are sorry your last order did not go as planned ({detail}). "
            "As an apology, here is a 15% discount on your next purchase.  "
        )

    return draft
