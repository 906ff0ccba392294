import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow.parquet as pq

from starloom.llm import jobs
from starloom.llm.corpus import read_documents
from starloom.llm.sharding import assign_shards, write_shards
from tests.llm.documents import EDGE_CASE_ROWS, documents, edge_case_documents


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def test_sharding_job_balances_shards_and_colocates_identical_texts(spark, medium_data):
    texts = {
        d.doc_id: d.text.encode() for d in read_documents(spark, medium_data).collect()
    }
    rows = jobs.document_shards(spark, medium_data).collect()
    assert sorted(row[:4] for row in rows) == sorted(
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    )
    sizes = {
        shard: sum(row.size for row in shard_rows)
        for shard, shard_rows in group_by_shard(rows).items()
    }
    assert list(sizes) == list(range(24)) and max(sizes.values()) < 1.25 * min(
        sizes.values()
    )
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )


def test_splits_at_byte_weighted_median(spark):
    rows = [(n, "x" * n * n) for n in range(100)]
    cumulative_bytes = list(accumulate((len(text) + 8 for _, text in rows), initial=0))
    split_index = min(
        range(100), key=lambda n: abs(cumulative_bytes[n] - cumulative_bytes[-1] / 2)
    )
    assignment = assign_shards(
        documents(spark, rows), ["n_chars"], target_bytes=cumulative_bytes[-1] - 1
    )
    actual = sorted(assignment.select("doc_key.doc_id", "shard").collect())
    assert actual == [(n, int(n >= split_index)) for n in range(100)]


def test_splits_on_widest_dimension(spark):
    grid = spark.range(400).selectExpr(
        "id AS doc_id",
        "string(1000 + id) AS text",
        "'flat' AS source",
        "id % 20 AS across",
        "date_add(DATE '2020-01-01', int(id div 20)) AS day",
    )
    shards = group_by_shard(
        assign_shards(grid, ["source", "across", "day"], shards=4).collect()
    )
    for shard, rows in shards.items():
        ids = [row.doc_key.doc_id for row in rows]
        assert ids == [n for n in range(400) if 2 * (n % 20 // 10) + n // 200 == shard]


def test_shards_are_balanced_with_skewed_text_and_identical_metadata(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    text_expr = "IF(id % 3 = 0, 'same', string(1000 + id)) AS text"
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", text_expr, "double('nan') AS score"
    )
    shards = group_by_shard(assign_shards(docs, ["score"], shards=5).collect())
    assert [len(rows) for rows in shards.values()] == [600] * 5


def test_edge_case_rows_are_written_to_assigned_shards_in_slot_order(spark, tmp_path):
    docs = edge_case_documents(spark)
    assignment = assign_shards(docs, shards=3)
    write_shards(docs, assignment, str(tmp_path / "out"))
    written = Counter()
    for shard, rows in group_by_shard(assignment.collect()).items():
        (file,) = (tmp_path / "out" / f"shard={shard}").glob("*.parquet")
        stored = pq.ParquetFile(file).read().to_pylist()
        assert [row["doc_id"] for row in stored] == [row.doc_key.doc_id for row in rows]
        written.update((row["doc_id"], row["text"]) for row in stored)
    assert written == Counter(row[:2] for row in EDGE_CASE_ROWS)


def test_empty_input_returns_no_shards(spark):
    assert assign_shards(documents(spark, []), shards=3).collect() == []
