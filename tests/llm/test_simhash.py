"""SimHash groups against fingerprints computed bit by bit and links found by comparing all pairs."""

import random
import re

import pytest
import xxhash

from inkwell.llm.simhash import keep_one_of_each_group, near_links, simhash_groups
from inkwell.operators.components import connected_components


def slow_fingerprint(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in re.split("[ \t\n\v\f\r]+", text) if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(nodes, linked):
    """{node: smallest node reachable}, by comparing all pairs."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    ordered = sorted(nodes)
    for i, a in enumerate(ordered):
        for b in ordered[i + 1:]:
            if linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


def near_copies(seed=5):
    """Made-up texts: originals of random words, copies with a changed word, exact copies, odd white space."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeé", k=5)) for _ in range(400)]
    texts = [None, "", " \n\t", "one", "One", "one two three four", "one  two three"]
    for _ in range(25):
        words = rng.choices(vocabulary, k=rng.choice([3, 40, 300]))
        texts.append(" ".join(words))
        for _ in range(3):
            changed = list(words)
            changed[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append("\n".join(changed).upper() if rng.random() < 0.3 else "\t ".join(changed))
    return texts + ["very long " * 30000]


def test_groups_match_all_pairs(spark):
    texts = near_copies()
    docs = [(i * 3 + 1, t, "x") for i, t in enumerate(texts)] + [(4, "", "repeated id")]
    got = simhash_groups(spark.createDataFrame(docs, "doc_id long, text string, fingerprint string")).collect()
    prints = {i: slow_fingerprint(t) for i, t, _ in docs}
    want = slow_components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert len(got) == len(docs)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {
        i: (f"{prints[i]:016x}", want[i]) for i in prints}
    assert len({r.component_id for r in got}) < len(texts) - 10  # near copies were linked


@pytest.mark.parametrize("max_bits", [2, 4, 7])
def test_links_join_every_pair_within_the_threshold(spark, max_bits, monkeypatch):
    # Random prints with neighbours at exactly the threshold and one bit beyond it, in a crowd around one print.
    monkeypatch.setattr("inkwell.llm.simhash.BLOCK", 64)
    rng = random.Random(max_bits)
    prints = set()
    for _ in range(60):
        fp = rng.getrandbits(64)
        prints.add(fp)
        for extra in (0, 1):
            prints.add(fp ^ sum(1 << b for b in rng.sample(range(64), max_bits + extra)))
    crowd = rng.getrandbits(64)
    prints |= {crowd ^ 1 << a ^ 1 << b for a in range(12) for b in range(12)}
    by_node = dict(enumerate(sorted(prints)))
    signed = [(fp - (1 << 64) if fp >> 63 else fp, n) for n, fp in by_node.items()]
    links = near_links(spark.createDataFrame(signed, "fp long, node long"), max_bits)
    assert all((by_node[r.a] ^ by_node[r.b]).bit_count() > 0 for r in links.collect())
    got = {r.node: r.component for r in connected_components(links).collect()}
    want = slow_components(by_node, lambda a, b: (by_node[a] ^ by_node[b]).bit_count() <= max_bits)
    assert {n: got.get(n, n) for n in by_node} == want


def test_components_of_chains_stars_and_nothing(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 230)]
    odd = [(None, 3), (5, 5), (200, 7)]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(chain + star + odd, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 230)]}
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_empty_table_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert simhash_groups(spark.createDataFrame([], schema)).collect() == []
    got = simhash_groups(spark.createDataFrame([(None, "a b c d"), (3, "a b c d"), (None, "other")], schema)).collect()
    assert sorted((r.doc_id is None, r.component_id is None) for r in got) == [(False, False), (True, False), (True, True)]


def test_unrelated_texts_with_one_id_both_stay(spark):
    first, second = (" ".join(f"{w}{i}" for i in range(60)) for w in ("tree", "lamp"))
    docs = [(1, first), (1, second), (1, first), (2, first), (3, second.upper()), (None, first)]
    kept = keep_one_of_each_group(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text.lower()) for r in kept) == sorted([(0, first), (1, first), (1, second)])
