"""Near duplicates and benchmark passages against comparisons of all pairs."""

import random
import re
from collections import Counter

from reelrank.llm.components import connected_components
from reelrank.llm.decontamination import find_leaks
from reelrank.llm.near_duplicates import near_duplicate_classes, shingle_set, signature


def text_of(rng, n):
    return [f"w{rng.randrange(3000)}" for _ in range(n)]


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return words


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def components_by_brute_force(rows, percent):
    sets, parent = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(sets[i]), root(i)) for i in ids}


def test_components_equal_those_of_all_pairs(spark, documents, stored):
    rng = random.Random(5)
    texts = [None, "", " \n", "one", "ONE", "one two", "one two three", "One Two\tthree", "é É", "é é"]
    for size, spread in ((120, 40), (60, 12), (80, 6), (300, 3)):
        base = text_of(rng, size)
        texts += [" ".join(edited(rng, base, rng.randrange(spread))) for _ in range(60)]
    chain = text_of(rng, 200)
    for _ in range(30):
        texts.append(" ".join(chain))
        chain = chain[4:] + text_of(rng, 4)
    rows = list(enumerate(texts)) + [(1000 + r.doc_id, r.text) for r in stored("documents").collect()]
    rng.shuffle(rows)
    got = {r.doc_id: r for r in near_duplicate_classes(documents(rows), 3, 85).collect()}
    expected = components_by_brute_force(rows, 85)
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == expected
    assert all(r.kept == (i == r.component_id) for i, r in got.items())


def test_alike_texts_with_distant_signatures_are_linked(spark, documents):
    rng = random.Random(3)
    rows = []
    while len(rows) < 10:
        words = text_of(rng, 204)
        # 178 of 222 shingles are shared, just over 80%.
        pair = [" ".join(words), " ".join(words[:-18] + [f"e{rng.randrange(10**6)}" for _ in range(18)])]
        first, second = (signature(shingle_set(text, 5)) for text in pair)
        if 16 <= (first != second).sum() <= 18:
            rows += [(len(rows), pair[0]), (len(rows) + 1, pair[1])]
    got = {r.doc_id: r.component_id for r in near_duplicate_classes(documents(rows)).collect()}
    assert got == {i: i - i % 2 for i in range(10)}


def test_repeated_rows_null_ids_and_no_rows(spark, documents):
    rows = [(None, "a b c d"), (5, "a b c d"), (5, "a b c d"), (7, None)]
    got = sorted(((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicate_classes(documents(rows)).collect()))
    assert got == [(0, 5, False), (5, 5, True), (5, 5, True), (7, 7, True)]
    assert near_duplicate_classes(documents([])).count() == 0


def test_connected_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(1, k) for k in range(2, 50)] + [(60, 60), (None, 3), (70, 71), (71, 70)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, **{k: 1 for k in range(1, 50)}, 70: 70, 71: 70}


def leaks_by_brute_force(rows, items):
    def words(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    def runs(w):
        return Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))

    found = {}
    for doc_id, text in rows:
        w = words(text)
        for item_id, item in items:
            n, own = len(words(item)), runs(words(item))
            for start in range(max(1, len(w) - n + 1)) if own else ():
                window = runs(w[start : start + n])
                alike = sum((own & window).values()) / max(1, sum((own | window).values()))
                if alike >= 0.8 and alike > found.get((doc_id, item_id), 0):
                    found[doc_id, item_id] = alike
    return found


def test_leaks_equal_those_of_all_windows(spark, documents):
    rng = random.Random(8)
    items = [(i, " ".join(text_of(rng, rng.choice([5, 14, 30, 60, 90])))) for i in range(25)]
    items += [(90, "too short"), (91, None), (92, items[0][1]), (93, "la la la la la la la la la la la la")]
    rows = [(0, None), (1, ""), (2, "la " * 40), (3, "la la la la la la la la la la la")]
    for k in range(160):
        passage = items[k % 25][1].split()
        passage = edited(rng, passage, rng.choice([0, 0, 1, 2])) if k % 2 else passage[rng.randrange(4) :]
        if k % 5 == 0:
            passage.insert(len(passage) // 2, "added")
        before, after = text_of(rng, rng.choice([0, 3, 50])), text_of(rng, rng.choice([0, 3, 50]))
        rows.append((10 + k, ", ".join([*before, *passage, *after]).upper()))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.similarity for r in find_leaks(documents(rows), benchmark).collect()}
    expected = leaks_by_brute_force(rows, items)
    assert len(expected) > 80
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 1e-9 for k in got)
    assert find_leaks(documents(rows), benchmark.limit(0)).count() == 0
    assert find_leaks(documents([]), benchmark).count() == 0
