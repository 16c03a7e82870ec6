"""Quality rules and license templates on small invented texts."""

import random
import re
from collections import Counter

from shelfcast.llm.license_templates import FULL_TEXTS, TEMPLATES, Automaton, _words, scan_licenses
from shelfcast.llm.quality import apply_quality_rules


def base_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(zip(words, words[1:], words[2:]))
    twice = {k + d for k in range(len(words) - 2) if runs[tuple(words[k : k + 3])] > 1 for d in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(twice)


def test_quality_counts_and_verdicts(spark):
    rng = random.Random(8)
    good = [f"good{i}" for i in range(40)]
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "a a a a a a"), (4, "x\nx\n\n\nx \U0001f600")]
    for i in range(5, 80):
        words = [rng.choice(good) if i % 3 else f"junk{rng.randrange(9)}#" for _ in range(rng.choice([30, 90, 200]))]
        rows.append((i, "".join(w + rng.choice(["  ", " ", "\n"]) for w in words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "7 as n_words", "'k' as w")
    trusted = spark.createDataFrame([(i,) for i in range(5, 80) if i % 3], "doc_id long")
    judged = apply_quality_rules(docs, trusted)
    got = {r.doc_id: r for r in judged.collect()}
    for i, text in rows:
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == base_counts(text)
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert r.kept == (not r.base_failed and i % 3 > 0)
    assert {r.doc_id for r in judged.where("kept").collect()} == {i for i, r in got.items() if r.kept}
    assert apply_quality_rules(docs, trusted.limit(0)).where("quality_score <> 0").count() == 0
    assert apply_quality_rules(docs.limit(0), trusted).count() == 0


def test_automata_take_optional_and_replaceable_regions():
    fits = lambda template, text: Automaton(template).match(_words(text), 0)
    assert fits("a [[b [[c]]]] d", "a d") == 2
    assert fits("a [[b [[c]]]] d", "a b d") == 3
    assert fits("a [[b [[c]]]] d", "A B c, d e") == 4
    assert fits("a [[b [[c]]]] d", "a c d") == 0
    assert fits("by {{2}} end", "by end") == 2
    assert fits("by {{2}} end", "by Jane Doe end") == 4
    assert fits("by {{2}} end", "by one two three end") == 0


def test_licenses_are_found_at_their_places(spark):
    text = "The MIT-License! mit license mit license. Licensed under the Apache License, Version 2.0"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "é mit licenses")], "doc_id long, text string")
    got = {r.doc_id: r for r in scan_licenses(docs).collect()}
    found = [(x.first_word, x.label, x.by_template, x.n_words) for x in got[1].found]
    assert got[1].n_words == 15
    assert found == [(1, "mit", False, 2), (3, "mit", False, 2), (5, "mit", False, 2), (7, "apache-2.0", True, 8), (10, "apache", False, 2)]
    assert (got[2].n_words, got[2].found, got[3].n_words, got[3].found) == (0, [], 3, [])


def test_a_changed_word_anywhere_is_no_license():
    assert {"apache-2.0", "bsd-2-clause", "bsd-3-clause", "bsd-4-clause", "gpl-2.0", "gpl-3.0", "mit-notice"} == set(FULL_TEXTS)
    for label, template in FULL_TEXTS.items():
        words = _words(re.sub(r"\{\{\d+\}\}", " ", re.sub(r"\[\[.*?\]\]", " ", template, flags=re.S)))
        automaton = Automaton(template)
        assert automaton.match(words, 0) == len(words) > 100
        for k in range(0, len(words), 1 + len(words) // 40):
            assert not automaton.match([*words[:k], b"unlike", *words[k + 1 :]], 0), (label, k)
        others = [x for x in FULL_TEXTS if x != label and Automaton(FULL_TEXTS[x]).match(words, 0)]
        assert not others


def test_gpl_notices_carry_their_version(spark):
    notice = """This program is free software: you can redistribute it and/or modify
        it under the terms of the GNU General Public License as published by
        the Free Software Foundation, either version {} of the License, or
        (at your option) any later version."""
    docs = spark.createDataFrame([(v, notice.format(v)) for v in (2, 3, 4)], "doc_id long, text string")
    got = {r.doc_id: [x.label for x in r.found if x.by_template] for r in scan_licenses(docs, TEMPLATES).collect()}
    assert got == {2: ["gpl-2.0"], 3: ["gpl-3.0"], 4: []}
