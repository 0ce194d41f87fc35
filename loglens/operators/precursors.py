"""Which kinds of warnings announce which kinds of errors on the same host."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.columns import micros
from loglens.plans.workspace import materialize


def _kinds_near(events: DataFrame, within: int, after: bool) -> DataFrame:
    """``host, slot, other, same, next`` for each kind of ``events`` in a slot or in the one next to it.

    An event of another kind at ``t`` in ``slot`` has one of kind ``other``
    less than or exactly ``within`` after it (before it) exactly if ``same`` is
    later (earlier) than ``t``, or ``next`` is no further away than ``within``.
    """
    far, near, step = (F.max, F.min, -1) if after else (F.min, F.max, 1)
    kinds = events.groupBy("host", "slot", F.col("kind").alias("other")).agg(far("at").alias("same"), near("at").alias("next"))
    none = F.lit(None).cast("long")
    here, beside = kinds.withColumn("next", none), kinds.withColumn("same", none).withColumn("slot", F.col("slot") + step)
    return here.unionByName(beside).groupBy("host", "slot", "other").agg(F.max("same").alias("same"), F.max("next").alias("next"))


def warnings_before_errors(events: DataFrame, seconds: int = 60) -> DataFrame:
    """``warning, error, warnings, errors, all_warnings, all_errors`` for ``events (host, logged_at, level, kind)``.

    A warning precedes an error when both come from one host and the error is
    later by at most ``seconds``. ``warnings`` counts those of the kind that
    precede an error of the other kind, and ``errors`` the errors so preceded;
    each counts once, however many partners it has.

    No event is paired with another. Time is cut into slots of ``seconds``, and
    for each kind only its first and last time in a slot matter, so a burst
    costs as many rows as it has events and kinds, not pairs. Events of one
    host, kind and time are folded first.
    """
    within = seconds * 1_000_000
    at = micros(F.col("logged_at"))
    folded = events.where(F.col("level").isin("WARN", "ERROR") & F.col("host").isNotNull() & at.isNotNull())
    folded = folded.groupBy("host", "level", "kind", at.alias("at")).agg(F.count(F.lit(1)).alias("n"))
    folded = materialize(folded.withColumn("slot", F.floor(F.col("at") / within)), "timed-kinds")
    warnings, errors = (folded.where(F.col("level") == level).drop("level") for level in ("WARN", "ERROR"))

    announced = warnings.join(_kinds_near(errors, within, after=True), ["host", "slot"])
    announced = announced.where((F.col("same") > F.col("at")) | (F.col("next") - F.col("at") <= within))
    announced = announced.groupBy(F.col("kind").alias("warning"), F.col("other").alias("error")).agg(F.sum("n").alias("warnings"))
    preceded = errors.join(_kinds_near(warnings, within, after=False), ["host", "slot"])
    preceded = preceded.where((F.col("same") < F.col("at")) | (F.col("at") - F.col("next") <= within))
    preceded = preceded.groupBy(F.col("other").alias("warning"), F.col("kind").alias("error")).agg(F.sum("n").alias("errors"))
    totals = [
        side.groupBy(F.col("kind").alias(name)).agg(F.sum("n").alias(f"all_{name}s")) for name, side in (("warning", warnings), ("error", errors))
    ]
    pairs = announced.join(preceded, ["warning", "error"]).join(totals[0], "warning").join(totals[1], "error")
    return pairs.select("warning", "error", "warnings", "errors", "all_warnings", "all_errors")
