"""Sources and hash parameters."""

from __future__ import annotations

import pytest

from trisketch.functions.hashing import AFFINE_PRIME, CUBIC_PRIME, HashRow, draw_hash_rows, load_hash_rows
from trisketch.sources.lines import read_item_stream
from trisketch.sources.tables import SCHEMAS, read_stream_table, read_table


def test_socket_source_declares_one_text_column(spark):
    stream = read_item_stream(spark, "socket", host="localhost", port="9")
    assert stream.isStreaming and stream.columns == ["line"]


def test_tables_read_with_declared_schemas(spark, small_dir):
    for name, schema in SCHEMAS.items():
        assert read_table(spark, small_dir, name).schema == schema
        stream = read_stream_table(spark, small_dir, name)
        assert stream.isStreaming and stream.schema == schema


def test_hash_rows_from_table_and_seed(spark, small_dir):
    rows = load_hash_rows(read_table(spark, small_dir, "hash_rows"), 5)
    assert [r.row_no for r in rows] == list(range(5))
    with pytest.raises(ValueError):
        load_hash_rows(read_table(spark, small_dir, "hash_rows"), 9)
    drawn = draw_hash_rows(5, seed=3)
    assert drawn == draw_hash_rows(5, seed=3) and drawn != draw_hash_rows(5, seed=4)
    for r in drawn:
        assert 1 <= r.a < AFFINE_PRIME and 0 <= r.b < AFFINE_PRIME and 1 <= r.k3 < CUBIC_PRIME
    with pytest.raises(ValueError):
        HashRow(0, 0, 1, 1, 1, 1, 1)
