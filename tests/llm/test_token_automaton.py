"""Token ids against the tokenizers library, and small automata against plain merging."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfcast.llm.token_automaton import compile_merges, decode_tokens, encode_texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# Made-up texts: accents, joined characters, other scripts, special tokens' names, odd white space, long runs.
ODD_TEXTS = [
    None,
    "",
    " \n\t",
    "Hello  World's İΣ ΑΣ é K ſ'S",
    "<|endoftext|>x <|ENDOFTEXT|> <|startoftext|><|endoftext|>",
    "12 3\x85b!! \x1c \x00 ᠎​　日本語 नमस्ते",
    "a" * 3000 + " " + "ab" * 999 + "!" * 500,
    "word " * 300_000,
]


def plain_merges(word, merges, suffix):
    parts = [*word[:-1], word[-1] + suffix]
    while True:
        pairs = [(merges.index(p), i) for i, p in enumerate(zip(parts, parts[1:])) if p in merges]
        if not pairs:
            return parts
        _, i = min(pairs)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]


@pytest.mark.parametrize("seed", range(30))
def test_small_automata_follow_the_merges(seed):
    rng = random.Random(seed)
    corpus = ["".join(rng.choices("aab", k=rng.randint(1, 12))) for _ in range(30)]
    symbols, merges = ["a", "b", "a$", "b$"], []
    for _ in range(12):
        split = [plain_merges(w, merges, "$") for w in corpus]
        pairs = sorted({p for parts in split for p in zip(parts, parts[1:])})
        if not pairs:
            break
        merges.append(rng.choice(pairs))
    vocabulary = symbols + ["".join(m) for m in merges]
    if len(set(vocabulary)) < len(vocabulary):
        with pytest.raises(ValueError):
            compile_merges({t: i for i, t in enumerate(vocabulary)}, merges, "$")
        return
    automaton = compile_merges({t: i for i, t in enumerate(vocabulary)}, merges, "$")
    for word in corpus + ["".join(rng.choices("ab", k=20)) for _ in range(50)]:
        assert [vocabulary[i] for i in automaton.path(word)] == plain_merges(word, merges, "$")


def test_matches_the_tokenizers_library(spark):
    rng = random.Random(1)
    texts = ODD_TEXTS + ["".join(rng.choices("abcdefghtniores'd!@#1éÉ日 ", k=300)) for _ in range(300)]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)] + [(None, "again", "x", "y"), (3, "again", "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string, decoded string")
    got = decode_tokens(encode_texts(docs, PATH), PATH).collect()
    key = lambda r: (str(r[0]), r[1])
    assert sorted(encode_texts(docs, PATH, decoded=True).collect(), key=key) == sorted(got, key=key)
    library = Tokenizer.from_file(PATH)
    library.no_truncation()
    library.no_padding()
    want = []
    for i, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((i, np.array(ids, "<u4").tobytes(), library.decode(ids, skip_special_tokens=False)))
    assert sorted([(r.doc_id, bytes(r.token_ids), r.decoded) for r in got], key=key) == sorted(want, key=key)


def test_other_vocabularies_are_refused(spark):
    with pytest.raises(ValueError):
        encode_texts(spark.createDataFrame([], "doc_id long, text string"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
