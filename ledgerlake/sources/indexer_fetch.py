"""Live fetch of pages from a paged indexer API.

``indexer_pages`` is a Spark Python Data Source with one input partition per
block chunk.  Pages of a chunk must be read in order, so paging happens
inside the task: from page 0 until a page has no items or ``has_more`` is
exactly false (a null ``has_more`` continues).  Each fetched page is emitted
as a row in the recorded ``indexer_pages`` shape, so
:func:`ledgerlake.sources.indexer.indexer_page_scan` reads live and recorded
pages alike.  A page that reports an error is emitted and ends its chunk;
the page scan then fails the job, so nothing is landed from a failed crawl.
"""

from __future__ import annotations

import datetime as dt
import itertools
import json
import sys

from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from ledgerlake import schemas
from ledgerlake.sources.transport import make_transport

# Code of this module runs in Python workers; ship it with the job so the
# package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Chunk(InputPartition):
    def __init__(self, start: int, end: int):
        self.start = start
        self.end = end


def page_url(template: str, page: int, from_date: str, start: int, end: int, page_size: int) -> str:
    return template.format(page=page, from_date=from_date, start=start, end=end, page_size=page_size)


def page_stops(body: str) -> bool:
    """True when paging ends after this page."""
    try:
        doc = json.loads(body)
    except ValueError:
        return True
    if not isinstance(doc, dict) or doc.get("error") is True:
        return True
    holder = doc["data"] if isinstance(doc.get("data"), dict) else doc
    items = holder.get("items")
    has_more = (holder.get("pagination") or {}).get("has_more")
    return not items or has_more is False


class IndexerPagesReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options
        self.start = int(options["start_block"])
        self.end = int(options["end_block"])
        if self.start > self.end:
            raise ValueError(f"start block {self.start} is after end block {self.end}")
        self.chunk = int(options.get("chunk_size", "900000"))

    def partitions(self):
        return [Chunk(s, min(s + self.chunk - 1, self.end)) for s in range(self.start, self.end + 1, self.chunk)]

    def read(self, chunk: Chunk):
        o = self.options
        transport = make_transport(o)
        page_size = int(o.get("page_size", "1000"))
        from_date = o["from_date"]
        headers = {"Authorization": f"Bearer {o['api_key']}"} if o.get("api_key") else None
        for page in itertools.count():
            url = page_url(o["url_template"], page, from_date, chunk.start, chunk.end, page_size)
            status, body = transport.get(url, headers)
            fetched = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            if status != 200:
                body = json.dumps({"error": True, "error_message": f"HTTP {status}: {body}"})
            yield (chunk.start, chunk.end, page, page_size, from_date, fetched, body)
            if page_stops(body):
                break


class IndexerPagesDataSource(DataSource):
    """``spark.read.format("indexer_pages")`` with options url_template (with
    {page}, {from_date}, {start}, {end}, {page_size}) or recorded, api_key,
    from_date, start_block, end_block, chunk_size and page_size."""

    @classmethod
    def name(cls):
        return "indexer_pages"

    def schema(self):
        return schemas.INDEXER_PAGES

    def reader(self, schema):
        return IndexerPagesReader(self.options)


def register(spark) -> None:
    spark.dataSource.register(IndexerPagesDataSource)
