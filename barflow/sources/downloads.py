"""Downloads kept as bytes: which can be used, the bars in them, and what has to be downloaded again.

A download is an archive (a ZIP whose first member holds kline lines) or a REST response (a JSON array of klines). Each
body is opened in the task that reads it, so a damaged one costs its own rows and nothing else.
"""

from __future__ import annotations

import io
import zipfile
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.parsing import parse_whole
from barflow.operators.bars import BAR_COLUMNS
from barflow.sources.api import scan_kline_json
from barflow.sources.archives import FIELD_COUNT, coerce_numeric, line_fields, normalize_epoch

PRICES = ["open", "high", "low", "close", "volume"]
# A response with as many klines has been cut off there; the rest needs a request of its own.
FULL_PAGE = 1000
# Milliseconds that a timestamp can hold.
LATEST_MS = 9 * 10**15


def first_member(body: bytes) -> tuple[str | None, str | None]:
    """Text of the first file in a ZIP, or why it can't be read whole."""
    try:
        with zipfile.ZipFile(io.BytesIO(body)) as archive:
            return archive.read(archive.infolist()[0]).decode("utf-8", errors="replace"), None
    except IndexError:
        return None, "empty_archive"
    except (zipfile.BadZipFile, zlib.error, EOFError, OSError, RuntimeError, ValueError):
        return None, "damaged_archive"


def opened(downloads: DataFrame) -> DataFrame:
    """``downloads`` with ``series_id``, the ``text`` of their body, and the ``problem`` of those that can't be used."""

    @F.arrow_udf("text string, problem string")
    def unzip(bodies: pa.Array) -> pa.Array:
        found = [first_member(body.as_py() or b"") for body in bodies]
        return pa.array([{"text": text, "problem": problem} for text, problem in found], pa.struct([("text", pa.string()), ("problem", pa.string())]))

    arrived = (F.col("http_status") == 200) & F.col("body").isNotNull()
    is_archive = F.col("kind").isin("monthly", "daily")
    unzipped = unzip(F.when(arrived & is_archive, F.col("body")))
    answer = F.when(arrived & ~is_archive, F.try_validate_utf8(F.col("body").cast("string")))
    read = downloads.withColumns({"_zip": unzipped, "_answer": answer})
    problem = (
        F.when(F.col("http_status").isNull(), "no_answer")
        .when(F.col("http_status") != 200, F.concat(F.lit("status_"), F.col("http_status").cast("string")))
        .when(F.col("body").isNull(), "no_answer")
        .when(is_archive, F.col("_zip.problem"))
        .when(F.json_array_length("_answer").isNull(), "no_array")
    )
    return read.select(
        "download_id", F.concat_ws("-", "pair", "timeframe").alias("series_id"), "pair", "timeframe", "kind", "start_ms", "end_ms", "fetched_at",
        F.when(is_archive, F.col("_zip.text")).otherwise(F.col("_answer")).alias("text"), problem.alias("problem"),
    )


def unusable(found: DataFrame) -> DataFrame:
    """Downloads that failed or are damaged, with the reason."""
    return found.filter("problem is not null").select("download_id", "series_id", "kind", "start_ms", "end_ms", "fetched_at", "problem")


def downloaded_bars(found: DataFrame) -> DataFrame:
    """Complete bars of all usable downloads, one per series and open time.

    Of several copies the first counts: monthly archives before daily ones before responses, then by download and place.
    A bad first copy is not replaced by a later one. ``kind`` and ``download_id`` tell where a bar came from.
    """
    usable = found.filter("problem is null")
    lines = usable.filter("kind != 'api'").select(
        F.col("download_id").alias("file_name"), "series_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.withColumn("_f", line_fields())
    lines = lines.select("file_name", "line_no", "series_id", *[F.get("_f", F.lit(i)).alias(f"f{i + 1}") for i in range(FIELD_COUNT)])
    archived = normalize_epoch(coerce_numeric(lines.filter(parse_whole(F.col("f1")).between(-LATEST_MS, LATEST_MS * 1000))))
    archived = archived.select("series_id", "open_time_ms", F.col("file_name").alias("download_id"), F.col("line_no").alias("place"), *PRICES)
    pages = usable.filter("kind = 'api'").select(F.col("download_id").alias("page_id"), "pair", "timeframe", F.col("text").alias("body"))
    answered = scan_kline_json(pages).filter(F.col("open_time").between(-LATEST_MS, LATEST_MS)).select(
        "series_id", F.col("open_time").alias("open_time_ms"), F.col("page_id").alias("download_id"), F.col("pos").alias("place"), *PRICES
    )
    kinds = F.broadcast(found.sparkSession.createDataFrame([("monthly", 1), ("daily", 2), ("api", 3)], "kind string, rank int"))
    rows = archived.unionByName(answered).join(usable.select("download_id", "kind"), "download_id").join(kinds, "kind")
    first = F.min(F.struct("rank", "download_id", "place", "kind", *PRICES))
    bars = rows.groupBy("series_id", "open_time_ms").agg(first.alias("bar")).select("series_id", F.timestamp_millis("open_time_ms").alias("ts"), "bar.*")
    return bars.dropna(subset=PRICES).select(*BAR_COLUMNS, "kind", "download_id")


def refetch_plan(found: DataFrame) -> DataFrame:
    """The longest stretches of each series that some download asks for and no usable one covers.

    A usable download covers all it asks for, with or without bars in it, but a full page only reaches to the close of
    its last bar. ``failed_downloads`` and ``last_failed_at`` tell of failed ones that overlap the stretch. Ranges of one
    series are put in order in one task: there are a few for each day, whatever the number of bars.
    """
    last_close = parse_whole(F.get(F.element_at(F.from_json("text", "array<array<string>>"), -1), F.lit(6)))
    is_full = (F.col("kind") == "api") & (F.json_array_length("text") >= FULL_PAGE)
    reached = F.when(is_full, F.least("end_ms", F.coalesce(last_close + 1, "start_ms"))).otherwise(F.col("end_ms"))
    asked = found.filter("end_ms > start_ms").withColumn("covered_to", F.when(F.col("problem").isNull(), reached))

    edge = lambda at, asks, covers: F.struct(F.col(at).alias("at"), F.lit(asks).alias("asks"), covers.cast("int").alias("covers"))
    covers = F.coalesce(F.col("covered_to") > F.col("start_ms"), F.lit(False)).cast("int")
    edges = asked.select("series_id", F.explode(F.array(
        edge("start_ms", 1, covers), edge("end_ms", -1, F.lit(0)), edge("covered_to", 0, -covers)
    )).alias("_e")).select("series_id", "_e.*").filter("at is not null")
    edges = edges.groupBy("series_id", "at").agg(F.sum("asks").alias("asks"), F.sum("covers").alias("covers"))
    in_order = Window.partitionBy("series_id").orderBy("at")
    # Between an edge and the next, all is missing or nothing; neighbouring missing parts are one stretch.
    parts = edges.withColumn("is_missing", (F.sum("asks").over(in_order) > 0) & (F.sum("covers").over(in_order) == 0))
    begins = F.col("is_missing") & ~F.coalesce(F.lag("is_missing").over(in_order), F.lit(False))
    parts = parts.withColumns({"end": F.lead("at").over(in_order), "stretch": F.sum(begins.cast("int")).over(in_order)})
    stretches = parts.filter("is_missing").groupBy("series_id", "stretch").agg(F.min("at").alias("start"), F.max("end").alias("end"))

    failed = asked.filter("problem is not null").select("series_id", "start_ms", "end_ms", "fetched_at")
    overlaps = (F.col("start_ms") < F.col("end")) & (F.col("end_ms") > F.col("start"))
    return stretches.join(failed, "series_id", "left").groupBy("series_id", "start", "end").agg(
        F.count_if(overlaps).alias("failed_downloads"), F.max(F.when(overlaps, F.col("fetched_at"))).alias("last_failed_at")
    ).select(
        "series_id", F.timestamp_millis("start").alias("start_ts"), F.timestamp_millis("end").alias("end_ts"), "failed_downloads", "last_failed_at"
    )
