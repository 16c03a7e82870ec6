"""Line removal, packing and source mixing on small invented rows."""

import math
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from shelfcast.llm.mixing import mix_sources, source_rates
from shelfcast.llm.packing import pack_documents
from shelfcast.llm.similar_lines import remove_similar_lines


def one_edit(a, b):
    """Whether two word lists differ in at most one word changed, added or missing."""
    if len(a) > len(b):
        a, b = b, a
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and a[k + (len(a) == len(b)) :] == b[k + 1 :]


def test_lines_match_brute_force(spark):
    rng = random.Random(5)
    words = ["a", "b", "c", "ü", "dd"]
    base = [rng.choices(words, k=n) for n in (2, 4, 4, 8, 9, 9, 12, 20)]
    rows = [(0, None, "x"), (1, "", "x"), (2, "\n \n", None)]
    for i in range(3, 130):
        lines = []
        for _ in range(rng.randint(1, 6)):
            line = list(rng.choice(base))
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                at = rng.randrange(len(line) + 1)
                line[at : at + rng.randint(0, 1)] = rng.choices(words, k=rng.randint(0, 1))
            lines.append(rng.choice([" ", "  "]).join(line))
        rows.append((i, "\n".join(lines), "s"))
    earlier, want = [], {}
    for i, text, _ in rows:
        kept = []
        for line in text.split("\n") if text is not None else []:
            own = line.split()
            same = any(own == x or len(own) >= 8 and len(x) >= 8 and one_edit(own, x) for x in earlier)
            if len(own) < 3 or not same:
                kept.append(line)
            earlier.append(own)
        want[i] = "\n".join(kept) if text is not None else None
    docs = spark.createDataFrame(rows, "doc_id long, text string, rest string").repartition(4)
    out = remove_similar_lines(docs)
    assert out.columns == ["doc_id", "text", "rest", "n_lines", "n_removed_lines"]
    assert {r.doc_id: r.text for r in out.collect()} == want
    assert remove_similar_lines(docs.limit(0)).count() == 0


def test_packing_places_every_word_once_without_conflict(spark):
    rng = random.Random(2)
    rows = [(0, None, "a"), (1, "", None), (2, "same text", "b"), (2, "same text", "b"), (3, "Same  text", "c")]
    rows += [(i, " ".join(f"w{i}_{k}" for k in range(rng.choice([3, 20, 49, 50, 130]))), rng.choice("aaabcdefg")) for i in range(4, 400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    pieces = pack_documents(docs, capacity=50).collect()
    bins, texts = defaultdict(list), defaultdict(list)
    for p in pieces:
        bins[p.sequence].append(p)
        texts[p.doc_id].append((p.first_word, p.text))
    for held in bins.values():
        held.sort(key=lambda p: p.start)
        assert all(a.start + a.n_words == b.start for a, b in zip(held, held[1:]))
        assert held[0].start == 0 and held[-1].start + held[-1].n_words <= 50
        assert sum("same text" == p.text.lower() for p in held) <= 1
    for i, text, _ in rows:
        if i != 2:
            assert " ".join(t for _, t in sorted(texts[i]) if t) == " ".join((text or "").split())
    assert len(texts[2]) == 2
    assert pack_documents(docs.limit(0)).count() == 0


def test_best_fit_fills_sequences():
    from shelfcast.llm.packing import pack_group

    rng = random.Random(1)
    documents = [(rng.choice("aaaabcdefg"), k, int(rng.expovariate(1 / 300)) + 5) for k in range(4000)]
    placed = pack_group(documents, 2048)
    assert sum(size for _, _, size, _, _ in placed) / 2048 / len({x[3] for x in placed}) > 0.94


def test_mixing_reaches_target_shares(spark):
    rows = [(i, "x" * 100, "big" if i % 10 else "small", 7) for i in range(20000)] + [(-1, None, None, 7), (-2, "", "empty", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copy int")
    mixed = mix_sources(docs, {"big": 1.0, "small": 1.0}, most=8)
    assert mixed.columns == ["doc_id", "text", "source", "copy"]
    got = Counter(r.source for r in mixed.collect())
    assert set(got) == {"big", "small"}
    assert abs(got["big"] - 10000) < 400 and abs(got["small"] - 10000) < 400
    # The numbers of appearances follow a Poisson distribution with mean 5.
    times = Counter(r["count"] for r in mixed.where("source = 'small'").groupBy("doc_id").count().collect())
    for k in range(1, 10):
        assert abs(times[k] - 2000 * math.exp(-5) * 5**k / math.factorial(k)) < 80
    order = [r.doc_id for r in mixed.select("doc_id").limit(1000).collect()]
    assert order != sorted(order) and order == [r.doc_id for r in mixed.select("doc_id").limit(1000).collect()]
    assert mix_sources(docs.limit(0)).count() == 0
    assert mix_sources(docs.withColumn("text", F.lit(None).cast("string"))).count() == 0


def test_what_a_small_source_cannot_take_goes_to_the_others(spark):
    sizes = {"tiny": 100, "small": 1000, "big": 8900}
    docs = spark.createDataFrame([(s, "x" * n) for s, n in sizes.items()], "source string, text string")
    rates = {r.source: r for r in source_rates(docs, {"tiny": 4.0, "small": 3.0, "big": 3.0}, 0.7, 4.0).collect()}
    # First tiny reaches the limit, then small with what tiny left.
    assert (rates["tiny"].rate, rates["small"].rate) == (4, 4)
    assert math.isclose(sum(r.rate * r.bytes for r in rates.values()), 10000)
    assert math.isclose(rates["tiny"].target_share, 0.4) and math.isclose(rates["tiny"].expected_share, 0.04)
    assert {r.rate for r in source_rates(docs, {"tiny": 1.0}, 0.7, 4.0).collect()} == {0, 4}
