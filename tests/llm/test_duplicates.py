import random

import numpy as np

from quarry.llm import decontamination, edits, groups, near_dedup


def slow_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def probability_jaccard(a, b):
    """Exact similarity of two weighted sets, each given as sorted values and their weights."""
    every = np.union1d(a[0], b[0])
    x, y = np.zeros(len(every)), np.zeros(len(every))
    x[np.searchsorted(every, a[0])], y[np.searchsorted(every, b[0])] = a[1], b[1]
    with np.errstate(divide="ignore"):
        ratio = x / y
    order = np.argsort(-ratio, kind="stable")
    x, y, ratio = x[order], y[order], ratio[order]
    # Before a shared value stand those for which x is relatively larger.
    above, below = np.cumsum(x), np.cumsum(y[::-1])[::-1] - y
    both = (x > 0) & (y > 0)
    return float((1 / (above[both] / x[both] + below[both] / y[both])).sum())


def test_edit_distance():
    draw = random.Random(1)
    for _ in range(500):
        a, b = ("".join(draw.choice("abc") for _ in range(draw.randint(0, 12))) for _ in range(2))
        assert edits.edit_distance(a, b) == slow_distance(a, b)
        assert all(edits.within(a, b, most) == (slow_distance(a, b) <= most) for most in (0, 1.5, 3, 6, 12))
        if a:
            assert edits.find_close(a, b)[0] == min(slow_distance(a, b[i:j]) for i in range(len(b) + 1)
                                                    for j in range(i, len(b) + 1))


def test_components_of_a_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(1, 30)] + [(100, k) for k in range(101, 130)] + [(7, 7)]
    found = {r.node: r.group for r in groups.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 1 for k in range(1, 31)} | {k: 100 for k in range(100, 130)}


def test_probability_jaccard_of_plain_sets():
    a, b = np.array([1, 2, 3, 5], np.uint64), np.array([2, 3, 5, 8, 9], np.uint64)
    assert abs(probability_jaccard((a, np.ones(4)), (b, np.ones(5))) - 3 / 6) < 1e-12


def test_registers_estimate_the_similarity():
    draw = np.random.default_rng(3)
    values = draw.integers(0, 1 << 63, 900).astype(np.uint64)
    weight = draw.integers(1, 4, 900).astype(float)
    one, two = np.sort(draw.permutation(900)[:700]), np.sort(draw.permutation(900)[:700])
    held = near_dedup.registers(np.concatenate([values[one], values[two]]), np.repeat([0, 1], 700),
                                np.concatenate([weight[one], weight[two]]), 2, 4_000)
    order = lambda x: (np.sort(values[x]), weight[x][np.argsort(values[x])])
    assert abs((held[0] == held[1]).mean() - probability_jaccard(order(one), order(two))) < 0.03


def test_near_duplicate_groups(docs, sentence):
    text = sentence(1, 200)
    words = text.split()
    edited = [" ".join(words[:k] + ["changed"] + words[k + 1:]) for k in (20, 90, 150)]
    half = " ".join(words[:100]) + " " + sentence(2, 100)
    table = docs(sentence(9, 50), text, *edited, text.upper() + "!", half, "two words", "Two, words.")
    found = {r.doc_id: r.group_id for r in near_dedup.near_duplicate_groups(table).collect()}
    assert found == {1: 1, 2: 2, 3: 2, 4: 2, 5: 2, 6: 2, 7: 7, 8: 8, 9: 8}
    assert sorted(r.doc_id for r in near_dedup.drop_near_duplicates(table).collect()) == [1, 2, 7, 8]


def test_many_unlike_copies_match_brute_force(docs, sentence):
    """Copies of one text with 0 to 7 changed words: some are linked only through others, some to none."""
    draw = random.Random(5)
    words, texts = sentence(6, 150).split(), []
    for k in range(120):
        copy = list(texts[draw.randrange(len(texts))]) if texts and k % 3 == 0 else list(words)
        for _ in range(draw.randint(1, 7)):
            copy[draw.randrange(len(copy))] = f"new{draw.randrange(10**6)}"
        texts.append(copy[:len(copy) - draw.randint(0, 6)])
    sets = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in texts]
    group = list(range(1, len(texts) + 1))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if len(x & y) >= 0.8 * len(x | y):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: r.group_id for r in near_dedup.near_duplicate_groups(docs(*map(" ".join, texts))).collect()}
    assert len(set(group)) > 5
    assert found == dict(enumerate(group, 1))


def test_benchmark_items_are_found_with_edits(spark, docs, sentence):
    item = sentence(3, 40)
    typo = item[:50] + "x" + item[51:120] + item[121:]
    table = docs(f"before {item.upper()} after", f"a {typo} b", item[:len(item) // 2], sentence(4, 300))
    items = spark.createDataFrame([("q1", item), ("q2", "yes"), ("q3", None)], "item_id string, text string")
    found = {(r.doc_id, r.item_id): r.distance for r in decontamination.find_items(table, items).collect()}
    assert found.keys() == {(1, "q1"), (2, "q1")}
    assert found[1, "q1"] == 0 and 1 <= found[2, "q1"] <= 2


def test_short_benchmark_items_are_found_as_whole_words(spark, docs):
    table = docs("So: what is 2 + 2? Four.", "What is 2 + 25?", "nothing")
    items = spark.createDataFrame([("q1", "What is 2 + 2?")], "item_id string, text string")
    assert [tuple(r) for r in decontamination.find_items(table, items).collect()] == [(1, "q1", 0, 14)]
    assert [r.doc_id for r in decontamination.drop_contaminated(table, items).collect()] == [2, 3]
    assert decontamination.drop_contaminated(table, items, min_chars=30).count() == 3
