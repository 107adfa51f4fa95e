"""Streaming ingest of station-file lines gives the same daily rows as the batch parser."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from tests.conftest import data_root
from trialframe.sources.weather import parse_weather_lines
from trialframe.streaming.weather import ingest_weather_stream


def test_stream_matches_batch(spark):
    root = data_root("sf0.001")
    table = pq.read_table(os.path.join(root, "weather_lines.parquet"))
    work = tempfile.mkdtemp(prefix="stream-test-")
    source = os.path.join(work, "incoming")
    os.makedirs(source)
    names = sorted(set(table.column("file_name").to_pylist()))
    half = set(names[: len(names) // 2])
    in_first = pc.is_in(table.column("file_name"), value_set=pa.array(sorted(half)))
    first, rest = table.filter(in_first), table.filter(pc.invert(in_first))
    pq.write_table(first, os.path.join(source, "part-0.parquet"))
    pq.write_table(rest, os.path.join(source, "part-1.parquet"))
    query = ingest_weather_stream(spark, source, os.path.join(work, "out"), os.path.join(work, "ckpt"))
    query.awaitTermination(300)
    streamed = spark.read.parquet(os.path.join(work, "out", "daily")).drop("batch")
    expected, _ = parse_weather_lines(spark.read.parquet(os.path.join(root, "weather_lines.parquet")))
    assert streamed.count() == expected.count()
    assert streamed.exceptAll(expected.select(*streamed.columns)).count() == 0
