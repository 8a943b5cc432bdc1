"""A micro-batch of bus messages is parsed once for all tables it lands in."""

import os
import tempfile

from tansaku.operators import messages
from tansaku.sources.tables import read_table
from tansaku.streaming.bus import LANDED_TABLES, land_batch, read_landed


def test_a_batch_is_parsed_once(spark, small_root, monkeypatch):
    batch, parsed, parse = read_table(spark, small_root, "bus_messages"), [], messages.payload
    want = {table: messages.landed_once(messages.land(batch, name)[0]).count() for name, table in LANDED_TABLES.items()}
    monkeypatch.setattr(messages, "payload", lambda data: parsed.append(data) or parse(data))
    out = os.path.join(tempfile.mkdtemp(prefix="tansaku-ingest-"), "tables")
    land_batch(batch, 0, out)
    assert len(parsed) == 1
    assert {table: read_landed(spark, out, table).count() for table in want} == want
