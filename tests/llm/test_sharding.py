import random
from collections import Counter, defaultdict

from strongroom.llm import sharding

ROWS = "doc_id bigint, size bigint, text int"
LINKS = "doc_id bigint, other_id bigint"


def check_slots_and_get_loads(assignments):
    slots, loads = defaultdict(list), Counter()
    for row in assignments:
        slots[row.shard].append(row.slot)
        loads[row.shard] += max(row.size or 1, 1)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return loads


def test_colocates_duplicates_unless_shards_would_be_skewed(spark):
    rng = random.Random(0)
    hot_key_rows = [(doc_id, 100, -1) for doc_id in range(1000)]
    small_groups = [(1000 + i, 50 + i // 3, i // 3) for i in range(240)]
    unique_rows = [
        (doc_id, rng.randint(1, 200), doc_id) for doc_id in range(2000, 3800)
    ]
    df = spark.createDataFrame(hot_key_rows + small_groups + unique_rows, ROWS)
    assignments = sharding.assign_shards(
        df, sharding.link_duplicates(df, "text"), shards=8
    ).collect()

    assert Counter(row[:3] for row in assignments) == Counter(
        hot_key_rows + small_groups + unique_rows
    )
    loads = check_slots_and_get_loads(assignments)
    assert set(loads) == set(range(8))
    assert max(loads.values()) - min(loads.values()) <= 400
    assert (
        len({(row.text, row.shard) for row in assignments if 0 <= row.text < 80}) <= 82
    )


def test_colocates_communities_when_all_shards_are_at_capacity(spark):
    rng = random.Random(1)
    links = [
        (doc_id, rng.randrange(200) * 4 + doc_id % 4)
        for doc_id in range(800)
        for _ in range(8)
    ]
    links += [tuple(rng.sample(range(800), 2)) for _ in range(100)]
    df = spark.createDataFrame([(doc_id, 10, 0) for doc_id in range(800)], ROWS)
    assignments = sharding.assign_shards(
        df, spark.createDataFrame(links, LINKS), shards=4
    ).collect()

    assert set(check_slots_and_get_loads(assignments).values()) == {2000}
    shard_by_doc = {row.doc_id: row.shard for row in assignments}
    assert sum(
        shard_by_doc[src] != shard_by_doc[dst] for src, dst in links
    ) < 0.2 * len(links)


def test_handles_edge_case_rows_and_links(spark, many_tasks):
    rows = [
        (None, 5, 0),
        (None, 5, 0),
        (1, None, 0),
        (2, -3, 0),
        (3, 4, 0),
        (3, 4, 0),
        (4, 10**12, None),
    ]
    links = [(1, 1), (None, 2), (2, None), (2, 99), (1, 3), (3, 1), (1, 3)]
    df = spark.createDataFrame(rows, ROWS).selectExpr(
        "*", "'old' AS shard", "'mine' AS linked", "'mine' AS row"
    )
    assignments = sharding.assign_shards(
        df, spark.createDataFrame(links, LINKS), shards=3
    ).collect()

    assert Counter(row[:3] for row in assignments) == Counter(rows)
    assert {(row.linked, row.row) for row in assignments} == {("mine", "mine")}
    assert set(check_slots_and_get_loads(assignments)) <= {0, 1, 2}
    assert len({row.shard for row in assignments if row.doc_id in (1, 3)}) == 1


def test_empty_input_returns_empty_output(spark):
    assert sharding.assign_shards(
        spark.createDataFrame([], ROWS), spark.createDataFrame([], LINKS)
    ).isEmpty()
