"""Test offset gap detection on synthetic Kafka records."""

import random
from datetime import datetime, timedelta
from itertools import pairwise

import pytest

from moodwire.operators.offsets import BLOCK_BITS, find_offset_gaps
from moodwire.sources.topics import KAFKA_RECORD_SCHEMA, FolderTopic
from tests.compare import assert_rows

NOON = datetime(2025, 3, 3, 12)


def record(partition: int | None, offset: int | None, seconds: int = 0) -> tuple:
    return None, b"{}", partition, offset, NOON + timedelta(seconds=seconds)


def reference_gaps(records: list[tuple]) -> list[tuple]:
    earliest = {
        (partition, offset): timestamp
        for *_, partition, offset, timestamp in sorted(records, reverse=True)
    }
    return [
        (
            partition,
            before + 1,
            after - 1,
            after - before - 1,
            earliest[partition, before],
            earliest[partition, after],
        )
        for (partition, before), (next_partition, after) in pairwise(sorted(earliest))
        if partition == next_partition and after - before > 1
    ]


@pytest.mark.parametrize("block_bits", [0, 3, BLOCK_BITS])
def test_gaps_match_reference_regardless_of_block_boundaries(frame, block_bits):
    rng = random.Random(block_bits)
    records = [
        record(rng.choice([0, 0, 0, 1]), rng.randrange(150), rng.randrange(99))
        for _ in range(300)
    ]
    records += [record(0, 2**63 - 1), record(7, 2047), record(7, 2048), record(8, 5)]
    invalid = [record(None, 1), record(None, 5), record(8, None)]
    assert_rows(
        find_offset_gaps(frame(KAFKA_RECORD_SCHEMA, records + invalid), block_bits),
        reference_gaps(records),
    )


def test_empty_input_has_no_gaps(frame):
    assert find_offset_gaps(frame(KAFKA_RECORD_SCHEMA, [])).isEmpty()


def test_commands_handle_duplicate_records_in_archive(spark, frame, run, tmp_path):
    records = [record(0, 4, 9), record(0, 1), record(0, 1)]
    frame(KAFKA_RECORD_SCHEMA, records).write.parquet(f"{tmp_path}/archive")
    run(f"topic-gaps --input {tmp_path}/archive --output {tmp_path}/gaps")
    assert_rows(spark.read.parquet(f"{tmp_path}/gaps"), reference_gaps(records))
    run(
        f"intake --input {tmp_path}/archive --output {tmp_path}/topic --checkpoint {tmp_path}/state --once"
    )
    assert_rows(
        FolderTopic(spark, f"{tmp_path}/topic").read(),
        [(0, NOON, b"{}"), (1, records[0][-1], b"{}")],
    )
