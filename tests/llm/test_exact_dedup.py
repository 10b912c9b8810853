import hashlib
import random
import re
from collections import Counter

from tests.llm.helpers import EDGE_CASE_TEXTS, documents, random_text
from wardline.llm import corpus, exact_dedup


def brute_force_duplicates(rows: list[tuple]) -> Counter:
    groups, expected = {}, Counter()
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[ \t-\r]", "", text or ""), []).append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    for content, members in groups.items():
        members.sort()
        digest = hashlib.sha256(content.encode()).hexdigest()
        expected.update(
            (member[2], members[0][2], len(members), rank == 0, digest)
            for rank, member in enumerate(members)
        )
    return expected


def test_hash_table_distinguishes_contents_when_all_digests_collide():
    table = exact_dedup.ContentHashTable()
    assert [table.number(b"same", bytes([n % 100])) for n in range(200)] == [
        *range(100)
    ] * 2


def test_handles_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "o n e"),
        (20, "o n e"),
        (21, "on\ne "),
        (None, "o\vn\fe"),
        (22, "One"),
        (23, "o\u00a0ne"),
    ]
    assert Counter(
        map(tuple, exact_dedup.find_exact_duplicates(documents(spark, rows)).collect())
    ) == brute_force_duplicates(rows)
    assert exact_dedup.find_exact_duplicates(documents(spark, [])).count() == 0


def test_repartitions_oversized_buckets(spark, monkeypatch):
    rng = random.Random(9)
    texts = ["hot " * 500] * 100 + [
        random_text(rng, rng.randrange(1, 200)) for _ in range(100)
    ] * 2
    rows = list(enumerate(rng.sample(texts, len(texts))))
    spill_labels, original_spill = [], corpus.spill
    monkeypatch.setattr(
        corpus,
        "spill",
        lambda *args: spill_labels.append(args[1]) or original_spill(*args),
    )
    result = exact_dedup.find_exact_duplicates(
        documents(spark, rows), bucket_bytes=1500
    )
    assert (
        Counter(map(tuple, result.collect())) == brute_force_duplicates(rows)
        and spill_labels.count("records") > 1
    )
