import math
import random

from pyspark.sql import functions as F

from moodwire.llm.sharding import assign_shards, write_shards
from tests.llm.samples import EDGE_CASE_ROWS

POINT_SCHEMA = "doc_id bigint, bytes bigint, x double, kind string"


def group_by_shard(sharded_df) -> dict[int, list]:
    shards: dict[int, list] = {}
    for row in sharded_df.collect():
        shards.setdefault(row.shard, []).append(row)
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    return shards


def test_shards_meet_target_size_with_skewed_data(frame):
    rng = random.Random(0)
    random_rows = [
        (key, rng.randint(1, 200), rng.expovariate(1), rng.choice("abcd"))
        for key in range(2000)
    ]
    rows = random_rows + [(key, 100, 0.5, "a") for key in range(2000, 3000)]
    total_bytes = sum(row[1] for row in rows)
    sharded_df = assign_shards(
        frame(POINT_SCHEMA, rows),
        F.col("bytes"),
        ["x", "kind"],
        math.ceil(total_bytes / 5),
        group=F.col("x"),
    )
    shards = group_by_shard(sharded_df)
    assert sorted(shards) == list(range(5)) and sum(map(len, shards.values())) == len(
        rows
    )
    assert all(
        abs(sum(row.bytes for row in rows) - total_bytes / 5) <= 300
        for rows in shards.values()
    )


def test_splits_widest_dimension_at_weighted_median(frame, spark, tmp_path):
    grid = [
        (10 * x + y, 3 if x < 2 else 1, float(x), y) for x in range(8) for y in range(8)
    ]
    points_df = frame("doc_id bigint, bytes bigint, x double, y int", grid)
    write_shards(
        assign_shards(points_df, F.col("bytes"), ["x", "y"], shards=4),
        str(tmp_path / "shards"),
    )
    bounding_boxes = [
        (
            min(r.x for r in rows),
            max(r.x for r in rows),
            min(r.y for r in rows),
            max(r.y for r in rows),
        )
        for _, rows in sorted(
            group_by_shard(spark.read.parquet(str(tmp_path / "shards"))).items()
        )
    ]
    assert bounding_boxes == [(0, 1, 0, 3), (0, 1, 4, 7), (2, 7, 0, 3), (2, 7, 4, 7)]


def test_assigns_each_edge_case_row_exactly_once(odd_docs):
    edge_values = F.array(
        F.lit(math.nan),
        F.lit(math.inf),
        F.lit(None).cast("double"),
        F.lit(-1e308),
        F.lit(1e308),
    )
    docs_df = odd_docs.withColumn(
        "x", edge_values[F.pmod(F.coalesce("doc_id", F.lit(0)), F.lit(5)).cast("int")]
    )
    sharded_df = assign_shards(docs_df, F.length("text") - 2, ["x", "text"], shards=4)
    assert sum(map(len, group_by_shard(sharded_df).values())) == len(EDGE_CASE_ROWS)
    assert sorted(sharded_df.columns) == sorted(docs_df.columns)


def test_empty_input_produces_no_shards(no_docs):
    assert assign_shards(no_docs, F.col("n_chars"), ["lang"], shards=16).isEmpty()


def test_shards_match_reference_kd_tree_leaves(frame):
    rng = random.Random(1)
    points = [
        (key, rng.randint(50, 99), rng.random(), rng.expovariate(1))
        for key in range(200)
    ]

    def extent(rows: list[tuple], axis: int) -> float:
        return max(row[axis] for row in rows) - min(row[axis] for row in rows)

    def build_leaves(rows: list[tuple], count: int) -> list[set]:
        if count == 1:
            return [{row[0] for row in rows}]
        widest_axis = max(
            (2, 3), key=lambda axis: extent(rows, axis) / extent(points, axis)
        )
        rows = sorted(rows, key=lambda row: row[widest_axis])
        target_weight = sum(row[1] for row in rows) * (count // 2) / count
        split_index = min(
            range(len(rows)),
            key=lambda i: (abs(sum(row[1] for row in rows[:i]) - target_weight), -i),
        )
        return build_leaves(rows[:split_index], count // 2) + build_leaves(
            rows[split_index:], count - count // 2
        )

    points_df = frame("doc_id bigint, bytes bigint, x double, y double", points)
    shards = group_by_shard(
        assign_shards(points_df, F.col("bytes"), ["x", "y"], shards=7)
    )
    assert [
        {row.doc_id for row in shards[shard]} for shard in range(7)
    ] == build_leaves(points, 7)
