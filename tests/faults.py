"""Fault injection helpers and a fake Kafka topic."""

import itertools
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from moodwire.sources.topics import KAFKA_RECORD_SCHEMA, KafkaTopic

_RECORD_TYPES = [
    pa.binary(),
    pa.binary(),
    pa.int32(),
    pa.int64(),
    pa.timestamp("us", "UTC"),
]


class Interrupted(Exception):
    pass


def delete_last_commit(checkpoint_dir: str) -> None:
    """Delete a checkpoint's latest commit to simulate a crash between writing and committing a batch."""
    for commits_dir in Path(checkpoint_dir).rglob("commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for path in [
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ]:
            path.unlink(missing_ok=True)


@contextmanager
def interrupted_after(calls: int, *methods: tuple[type, str]) -> Iterator[None]:
    """Patch `methods` to raise `Interrupted` once, right after they complete a combined total of `calls` calls."""
    counter = itertools.count(1)

    def inject_failure(method):
        def wrapper(*args, **kwargs):
            result = method(*args, **kwargs)
            if next(counter) == calls:
                raise Interrupted
            return result

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for cls, name in methods:
            patch.setattr(cls, name, inject_failure(getattr(cls, name)))
        yield


class FakeKafkaTopic(KafkaTopic):
    """A fake Kafka topic backed by a directory of Parquet files in the Kafka connector's record format."""

    def __init__(self, spark, folder: Path):
        super().__init__(spark, "broker.example:9092", folder.name)
        self.folder = folder
        folder.mkdir(parents=True, exist_ok=True)

    def records(self) -> list[dict]:
        return pq.read_table(self.folder).to_pylist()

    def add(self, records: list[tuple]) -> None:
        columns = [
            pa.array(values, data_type)
            for values, data_type in zip(zip(*records), _RECORD_TYPES)
        ]
        names = [field.split()[0] for field in KAFKA_RECORD_SCHEMA.split(", ")]
        pq.write_table(
            pa.table(columns, names), self.folder / f"{uuid.uuid4().hex}.parquet"
        )

    def _load(self, reader):
        return reader.schema(KAFKA_RECORD_SCHEMA).parquet(str(self.folder))

    def _send(self, records_df) -> None:
        offsets = Counter(record["partition"] for record in self.records())
        new_records = []
        for key, value in records_df.collect():
            partition = sum(key) % 3
            new_records.append(
                (key, value, partition, offsets[partition], datetime.now(UTC))
            )
            offsets[partition] += 1
        if new_records:
            self.add(new_records)
