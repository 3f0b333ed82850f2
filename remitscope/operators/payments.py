"""Choosing the payment method the routed provider's scraper selects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitscope import settings


def payment_tier(layout="layout", label="label", is_default="is_default"):
    """Preference tier of one option (1 is best); null when the option is never chosen.

    Summary layout: a bank account or bank transfer label (case-sensitive), then
    an instant bank transfer, then the page default.  Form layout: any label
    mentioning a bank (any case), then any option.
    """
    lab = F.col(label)
    bank = F.lit(False)
    for marker in settings.SUMMARY_BANK_MARKERS:
        bank = bank | lab.contains(marker)
    summary = (
        F.when(bank, 1)
        .when(lab.contains(settings.SUMMARY_INSTANT_MARKER), 2)
        .when(F.coalesce(F.col(is_default), F.lit(False)), 3)
    )
    form = F.when(F.lower(lab).contains(settings.FORM_BANK_MARKER), 1).otherwise(2)
    return F.when(F.col(layout) == "summary", summary).when(F.col(layout) == "form", form)


def preferred_payment(methods: DataFrame) -> DataFrame:
    """One method per page and direction: the best tier, then the lowest position."""
    tiered = methods.withColumn("_tier", payment_tier()).where(F.col("_tier").isNotNull())
    best = tiered.groupBy("seq", "direction").agg(
        F.min_by(F.struct("pos", "label"), F.struct("_tier", "pos")).alias("m")
    )
    return best.select("seq", "direction", F.col("m.pos").alias("pos"), F.col("m.label").alias("label"))
