"""Cross-checks between layers, and replaying dead letters.

``reconcile`` compares the merged CSV history with silver built from the
topic: a full outer join on ``(symbol, date)`` lists bars that only one side
holds and bars whose values differ.

``changed_bars`` picks the messages that would change silver, so that a publish
need not resend the whole history.

``replay_dead_letters`` re-validates the rows held in dead letters (for
instance after a send timeout, or once their source was corrected) with the
publisher's rules and republishes those that pass now.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import validation as V
from .cleaning import SILVER_KEYS, candidates, latest_versions
from .messages import dead_letter_input_text

COMPARED = ("open", "high", "low", "close", "volume")


def reconcile(history: DataFrame, silver: DataFrame) -> DataFrame:
    """Bars missing from either side, or differing in value (NaN equals NaN)."""
    h = history.where(F.col("symbol").isNotNull() & F.col("date").isNotNull()).select(
        "symbol", "date", F.lit(True).alias("_in_history"), *[F.col(c).alias(f"history_{c}") for c in COMPARED]
    )
    s = silver.select(
        "symbol", "date", F.lit(True).alias("_in_silver"),
        *[F.col(c).cast("double").alias(f"silver_{c}") for c in COMPARED],
    )
    joined = h.join(s, ["symbol", "date"], "full_outer")
    differs = F.lit(False)
    for c in COMPARED:
        differs = differs | ~F.col(f"history_{c}").eqNullSafe(F.col(f"silver_{c}"))
    status = (
        F.when(F.col("_in_silver").isNull(), F.lit("missing_in_silver"))
        .when(F.col("_in_history").isNull(), F.lit("missing_in_history"))
        .when(differs, F.lit("differs"))
    )
    return joined.withColumn("status", status).where(F.col("status").isNotNull()).select(
        "symbol", "date", "status", *[f"history_{c}" for c in COMPARED], *[f"silver_{c}" for c in COMPARED]
    )


def changed_bars(published: DataFrame, silver: DataFrame) -> DataFrame:
    """The price messages that silver's filters would keep and whose bar silver lacks or holds with other values."""
    valid = candidates(published.withColumns({"_date": F.col("date"), "kafka_timestamp": F.current_timestamp()}))
    known = silver.select(*SILVER_KEYS, *COMPARED)
    changed = valid.join(known, known.columns, "left_anti")  # no value is null on either side
    return changed.withColumn("date", F.col("_date")).select(*published.columns)


def replay_dead_letters(
    records: DataFrame,
    price_topic,
    clock: _dt.datetime,
    run_id: str,
    corrections: DataFrame | None = None,
) -> DataFrame:
    """Republish the dead-lettered rows that pass validation now, each once; returns what was sent.

    ``corrections`` (optional) holds whole source rows as text, with ``dead_partition`` and ``dead_offset`` of the
    letter, ``corrected_at`` and ``fix_id``. A letter's latest correction replaces its row. ``run_id`` names
    this replay: one that is already in the topic sends nothing again.
    """
    letter = ("dead_partition", "dead_offset")
    rows = dead_letter_input_text(records).dropDuplicates(["partition", "offset"]).select(
        F.col("partition").alias(letter[0]), F.col("offset").alias(letter[1]), F.struct(*V.TEXT_COLUMNS).alias("row")
    )
    if corrections is not None:
        fixed = corrections.select(*letter, "corrected_at", "fix_id", F.struct(*V.TEXT_COLUMNS).alias("fixed"))
        latest = latest_versions(fixed, keys=letter, order=("corrected_at", "fix_id")).select(*letter, "fixed")
        rows = rows.join(latest, list(letter), "left").select(*letter, F.coalesce("fixed", "row").alias("row"))
    published = V.published_rows(V.check_rows(rows.select("row.*", *letter)), clock)
    sent = price_topic.publish(V.encode_messages(published), run_id=run_id, timestamp=clock)
    return published.where("false") if sent is False else published
