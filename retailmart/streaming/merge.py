"""Merge re-landed, corrected per-store files into already loaded orders.

A stream takes each file name once, so a corrected file landing again under
the same name is not read by it. This batch job brings the loaded rows up to
date: for every file whose latest landing is newer than the landing its rows
came from, those rows are removed and the accepted lines of the latest landing
are inserted with new order ids. Rows of other files keep their ids, and
running the merge again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ids import consecutive_ids
from ..operators import load
from ..schema import FACT_COLUMNS

LOADED_COLUMNS = ("file_name", "line_no", "landed_at", *FACT_COLUMNS)


def merge_relanded_bursts(loaded: DataFrame, lines: DataFrame, fact: DataFrame) -> DataFrame:
    """Replace rows of superseded landings by the accepted lines of the latest one.

    ``loaded`` holds loaded order rows with their ``file_name``, ``line_no``
    and ``landed_at``; ``lines`` the staged lines of every landing; ``fact``
    the historical fact, whose ids new rows must stay above. A file with no
    loaded rows counts as loaded from its first landing.
    """
    latest = lines.groupBy("file_name").agg(
        F.max("landed_at").alias("latest"), F.min("landed_at").alias("first")
    )
    loaded_at = loaded.groupBy("file_name").agg(F.max("landed_at").alias("loaded"))
    stale = (
        latest.join(loaded_at, "file_name", "left")
        .filter(F.col("latest") > F.coalesce(F.col("loaded"), F.col("first")))
        .select("file_name", F.col("latest").alias("landed_at"))
    )
    kept = loaded.join(stale.select("file_name"), "file_name", "left_anti")
    relanded = lines.join(stale, ["file_name", "landed_at"], "left_semi")
    parsed = load.parse_bursts(load.data_lines(relanded, blank="trim"))
    good = load.accepted(parsed).select(*load.BURST_COLUMNS, "landed_at")
    start = max(load.next_id(fact, "order_id"), load.next_id(loaded, "order_id"))
    inserted = consecutive_ids(good, load.LOAD_ORDER, start, "order_id")
    return kept.select(*LOADED_COLUMNS).unionByName(inserted.select(*LOADED_COLUMNS))
