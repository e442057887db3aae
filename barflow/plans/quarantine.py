"""Every faulty input of the ingest in one table, with the reason why it is not used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.plans.ingest import RawSources, requests_without_data
from barflow.sources.archives import line_faults, published_files


def _entries(rows: DataFrame, kind: str, source: str, reason: Column, line_no: Column | None = None, content: Column | None = None) -> DataFrame:
    return rows.select(
        F.lit(kind).alias("kind"),
        F.col(source).cast("string").alias("source"),
        (F.lit(0) if line_no is None else line_no).cast("int").alias("line_no"),
        reason.alias("reason"),
        (F.lit("") if content is None else content).alias("content"),
    )


def ingest_quarantine(src: RawSources, files: DataFrame, lines: DataFrame, pages: DataFrame) -> DataFrame:
    """Faulty requests, archives, lines and pages, and valid requests that find no data. Repeated inputs count once.

    Inputs are listed whether or not a request needs them. Lines and page bodies are kept as they are in ``content``.
    """
    published = published_files(files)
    present = published.filter("published").select("file_name")
    faulty_pages = pages.filter(F.json_array_length("body").isNull()).select("page_id", "body").distinct()
    code = F.coalesce(F.get_json_object("body", "$.code"), F.lit("unreadable"))
    parts = [
        _entries(src.validated.filter("not valid"), "request", "request_id", F.col("reason")),
        _entries(requests_without_data(src), "no_data", "request_id", F.lit("no_data")),
        _entries(published.filter("not published"), "archive", "file_name", F.lit("not_published")),
        _entries(line_faults(lines.join(present, "file_name", "left_semi")), "line", "file_name", F.col("reason"), F.col("line_no"), F.col("line")),
        _entries(faulty_pages, "page", "page_id", code, content=F.col("body")),
    ]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found
