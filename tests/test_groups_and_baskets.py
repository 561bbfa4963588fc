"""Identity groups and companion products against plain Python versions, with one hot contact and one very large order."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from ledgerflow.analytics import affinity
from ledgerflow.analytics.customers import identity_groups
from ledgerflow.functions.columns import EMAIL_PATTERN
from ledgerflow.jobs.customers import customer_identity_groups
from ledgerflow.operators.components import connected_groups, links_by_shared_value


def plain_groups(rows):
    """(id, smallest id of its group, size of the group) for rows of (id, email, phone)."""
    parent = {i: i for i, _, _ in rows if i is not None}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    first = {}
    for i, email, phone in rows:
        if i is None:
            continue
        address = (email or "").strip(" ").translate({c: c + 32 for c in range(65, 91)})
        digits = re.sub("[^0-9]", "", phone or "")
        phone = digits if len(digits) == 11 and digits[0] == "1" else "1" + digits if len(digits) == 10 else None
        for contact in (address if re.fullmatch(EMAIL_PATTERN.strip("^$").replace("\\z", ""), address) else None, phone):
            if contact:
                a, b = sorted((root(first.setdefault(contact, i)), root(i)))
                parent[b] = a
    sizes = Counter(map(root, parent))
    return sorted((i, root(i), sizes[root(i)]) for i in parent)


def test_identity_groups_of_made_up_accounts(spark):
    pick = random.Random(2)
    chain = [(10_000 - i, f"c{i}@x.org", None) for i in range(300)] + [(10_000 - i, f" C{i + 1}@X.org ", None) for i in range(300)]
    hot = [(20_000 + i, "shared@shop.example", None) for i in range(4000)]
    pairs = [(pick.randrange(500), None, f"({pick.randrange(100, 700)}) 555-0101") for _ in range(300)]
    odd = [(None, "c5@x.org", "5555550101"), (7, "not an address", ""), (8, "not an address", None), (8, None, "12"), (9, "É@x.org", None), (-3, None, "1 200 555 0101")]
    rows = chain + hot + pairs + pairs[:40] + odd
    found = identity_groups(spark.createDataFrame(rows, "customer_id long, email string, phone string").repartition(5))
    assert sorted(map(tuple, found.collect())) == plain_groups(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_identity_groups_of_customers(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    rows = [tuple(r) for r in spark.read.parquet(f"{path}/customer_master.parquet").select("customer_id", "email", "phone").collect()]
    assert sorted(map(tuple, customer_identity_groups(spark, path).collect())) == plain_groups(rows)


def test_a_shared_value_gives_no_pairs(spark):
    pairs = spark.createDataFrame([(i, "same") for i in range(1000)], "id long, value string")
    assert links_by_shared_value(pairs, "id", "value").count() == 999


def test_no_links_give_no_groups(spark):
    assert connected_groups(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0


def test_companions_with_a_very_large_order(spark, monkeypatch):
    monkeypatch.setattr(affinity, "SLICE", 20)
    pick = random.Random(4)
    baskets = {i: pick.sample(range(60), pick.randint(1, 6)) for i in range(200)} | {999: list(range(300))}
    rows = [(o, p, "Completed") for o, items in baskets.items() for p in items]
    rows += rows[:50] + [(1, None, "Completed"), (1, 7, "completed"), (2, 8, None)]
    together, sold = defaultdict(Counter), Counter()
    for items in baskets.values():
        sold.update(items)
        for a, b in combinations(items, 2):
            together[a][b] += 1
            together[b][a] += 1
    expected = []
    for a, companions in together.items():
        best = sorted(companions.items(), key=lambda x: (-x[1], x[0]))[:5]
        expected += [(a, b, rank, n, n / sold[a], n * len(baskets) / (sold[a] * sold[b])) for rank, (b, n) in enumerate(best, 1)]
    lines = spark.createDataFrame(rows, "order_id long, product_id long, order_status string")
    assert sorted(map(tuple, affinity.bought_together(lines).collect())) == sorted(expected)
    items = lines.where("order_status = 'Completed' and product_id is not null").select("order_id", "product_id").distinct()
    assert affinity.item_pairs(items, "order_id", "product_id", 20).count() == sum(len(c) for c in together.values()) // 2
