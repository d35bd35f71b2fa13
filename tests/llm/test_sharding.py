import random
import zlib
from collections import defaultdict

from encore.llm import sharding as s


def test_shards_are_even_numbered_and_keep_equal_texts_together(documents, monkeypatch):
    monkeypatch.setattr(s, "CELL_ROWS", 100)
    rng = random.Random(4)
    texts = [None, "", "é" * 50] + ["x" * rng.randint(1, 400) + str(rng.randint(0, 400)) for _ in range(700)]
    rows, slots = s.shard_documents(documents(texts), 8)
    rows = rows.collect()
    assert len(rows) == len(texts) and slots.version == 1 and not slots.spread
    shards, of_text = defaultdict(list), defaultdict(set)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        shards[r.shard].append(r)
        of_text[data].add(r.shard)
    loads = [sum(r.size for r in shards[k]) for k in range(8)]
    assert max(loads) - min(loads) < 0.02 * sum(loads) / 8
    assert all(sorted(r.place for r in rows) == list(range(len(rows))) for rows in shards.values())
    assert all(len(found) == 1 for found in of_text.values())


def test_a_text_that_outweighs_a_shard_is_spread(documents):
    rows, slots = s.shard_documents(documents(["copy" * 20] * 500 + [f"text {i}" for i in range(500)]), 4)
    loads = defaultdict(int)
    for r in rows.collect():
        loads[r.shard] += r.size
    assert slots.spread and max(loads.values()) - min(loads.values()) < 0.05 * sum(loads.values()) / 4


def test_a_heavy_text_that_fits_into_a_shard_stays_together(documents):
    texts = ["copy" * 20] * 300 + [f"some other text {i}" * 3 for i in range(1_500)]
    rows, slots = s.shard_documents(documents(texts), 4)
    loads, of_copies = defaultdict(int), set()
    for r in rows.collect():
        loads[r.shard] += r.size
        if r.doc_id < 300:
            of_copies.add(r.shard)
    assert 300 * 81 > 0.5 * sum(loads.values()) / 4 and not slots.spread and len(of_copies) == 1
    assert max(loads.values()) - min(loads.values()) < 0.05 * sum(loads.values()) / 4


def test_the_stored_map_is_edited_from_run_to_run(documents, tmp_dir):
    texts, path = [f"text {i}" * (1 + i % 9) for i in range(900)], f"{tmp_dir}/map"
    first = {r.doc_id: r.shard for r in s.shard_documents(documents(texts), 4, path)[0].collect()}
    rows, slots = s.shard_documents(documents(texts + ["new text"] * 40), 4, path)
    second = {r.doc_id: r.shard for r in rows.collect()}
    assert slots.version == 2 and slots == s.load_map(rows.sparkSession, path)
    assert sum(first[i] != second[i] for i in first) < 90
    grown, slots = s.shard_documents(documents(texts), 5, path)
    third = {r.doc_id: r.shard for r in grown.collect()}
    assert slots.version == 3 and set(third.values()) == set(range(5))
    assert sum(third[i] != second[i] for i in third) < 400


def test_rebalancing_moves_little_and_versions_can_be_reloaded(spark, tmp_dir):
    weights = {slot: 100 for slot in range(s.SLOTS)}
    one = s.rebalance(s.first_map(8), weights)
    assert one.shard_of == s.first_map(8).shard_of
    weights[5] += 5_000
    two = s.rebalance(one, weights)
    assert 0 < sum(a != b for a, b in zip(one.shard_of, two.shard_of, strict=True)) < 60
    path = f"{tmp_dir}/map"
    s.save_map(spark, one, path)
    s.save_map(spark, two, path)
    assert s.load_map(spark, path) == two and s.load_map(spark, path, 1) == one


def test_written_shards_hold_every_document_once(spark, documents, tmp_dir):
    docs = documents([f"text {i}" for i in range(60)] + ["text 1", None])
    rows, slots = s.shard_documents(docs, 3)
    s.write_shards(docs, slots, f"{tmp_dir}/shards")
    stored = {(r.doc_id, r.shard) for r in spark.read.parquet(f"{tmp_dir}/shards").collect()}
    assert stored == {(r.doc_id, r.shard) for r in rows.collect()} and len(stored) == 62


def test_empty_table(documents):
    assert s.shard_documents(documents(["a"]).limit(0), 8)[0].count() == 0
