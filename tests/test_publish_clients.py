"""Publishing board writes through an external client: every set key is sent
by one writer, in write order, and the store ends up with the last write of
every (set key, score).  The client here is a stand-in made up for the test:
it appends each call to a file of its own."""

import glob
import json
import os
import sys
import tempfile
import uuid

from pyspark import cloudpickle

from tallyrank.operators.upsert import last_write_wins
from tallyrank.sinks.boards import publish_to_clients
from tallyrank.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class AppendingClient:
    def __init__(self, folder):
        self.handle = open(os.path.join(folder, f"{uuid.uuid4().hex}.jsonl"), "w")

    def replace(self, set_key, score, member):
        self.handle.write(json.dumps([set_key, score, member]) + "\n")

    def close(self):
        self.handle.close()


def test_each_set_key_has_one_writer_and_last_write_wins(spark, odd):
    folder = tempfile.mkdtemp(prefix="board-client-")
    writes = read_table(spark, odd, "board_writes")
    publish_to_clients(writes, ["batch_id", "write_seq"], lambda: AppendingClient(folder), partitions=4)
    state, writers = {}, {}
    for path in glob.glob(os.path.join(folder, "*.jsonl")):
        with open(path) as handle:
            for line in handle:
                set_key, score, member = json.loads(line)
                assert writers.setdefault(set_key, path) == path
                state[(set_key, score)] = member
    expected = {(r.set_key, r.score): r.member
                for r in last_write_wins(writes, ["batch_id", "write_seq"]).collect()}
    assert state == expected
