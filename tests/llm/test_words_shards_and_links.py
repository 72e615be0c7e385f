"""Spelling variants, shards and token links against brute force. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adledger.llm import language_id
from adledger.llm.sharding import permute, shard_rows, write_shards
from adledger.llm.spelling import latin_words, one_edit_pairs, spelling_variants
from adledger.llm.token_alignment import index_links, pair_counts, score_documents
from adledger.llm.token_files import WordTokenizer
from adledger.session import new_run_dir

RANDOM = random.Random(11)


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_sorted_scan_finds_exactly_the_pairs_one_edit_apart():
    for _ in range(500):
        words = sorted({"".join(RANDOM.choices("abß", k=RANDOM.randint(0, 6))) for _ in range(RANDOM.randint(0, 40))})
        near = {(i, j) for j in range(len(words)) for i in range(j) if one_edit(words[i], words[j])}
        assert set(one_edit_pairs(words)) == near


def test_latin_words_are_whole_runs(spark):
    docs = spark.createDataFrame([(1, "ÉTÉ d'Abc-ñandú × a1b"), (2, None), (3, "漢字 12")], "doc_id int, text string")
    assert [r.word for r in latin_words(docs).collect()] == ["ÉtÉ", "d", "abc", "ñandú", "×", "a", "b"]
    assert [r.word for r in latin_words(docs, letters=4).collect()] == ["ñandú"]


def test_variants_match_brute_force(spark):
    counts = Counter({"".join(RANDOM.choices("ab", k=RANDOM.randint(6, 10))): RANDOM.choice([1, 2, 3, 30, 400]) for _ in range(300)})
    counts |= {"variant": 1000, "varint": 9, "varient": 100, "varients": 10, "varientss": 1}
    rows = [(word, 1) for word, n in counts.items() for _ in range(n)] + [(None, 1)]
    words = spark.createDataFrame(rows, "word string, n int")
    known = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in known if one_edit(v, w)] for w in known}
    form = {}
    for word, n in known.items():
        best = min(near[word], key=lambda v: (-known[v], v), default=None)
        form[word] = best if best and known[best] >= 10 * n else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    expected = {w: (form[w], root(w), n, len(near[w]), known.get(form[w])) for w, n in known.items()}
    assert {r[0]: tuple(r[1:]) for r in spelling_variants(words).collect()} == expected
    assert expected["varients"][:2] == ("varient", "variant")
    assert spelling_variants(words.where("false")).count() == 0


def test_permutation_reaches_every_place(spark):
    for total in (1, 2, 3, 10, 101, 2500, 2501):
        numbers = spark.range(total).withColumnRenamed("id", "at")
        places = [r.at for r in permute(numbers, "at", total, seed=4).collect()]
        assert sorted(places) == list(range(total))
    assert sum(abs(a - b) < 50 for a, b in zip(places, places[1:], strict=False)) < 200


def test_shards_are_even_and_do_not_depend_on_the_layout(spark):
    rows = [(i if i % 50 else None, f"text {i}", i, "x") for i in range(1003)] + [(5, "text 5", 5, "x")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int, _part string")
    sharded = shard_rows(docs, 8, by=("doc_id", "text"))
    assert sharded.columns == ["doc_id", "text", "_part", "shard", "slot"]
    found = sharded.collect()
    places = sorted((r.shard, r.slot) for r in found)
    assert places == [(s, i) for s in range(8) for i in range(125 + (s < 6))]
    again = shard_rows(docs.repartition(7), 8, by=("doc_id", "text")).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    assert shard_rows(docs.where("false"), 8).count() == 0

    path = new_run_dir(spark, "shards_test")
    write_shards(sharded, path, files=5)
    stored = spark.read.parquet(path).select(sharded.columns)
    assert sorted(map(str, stored.collect())) == sorted(map(str, found))


TEXTS = [
    None,
    "",
    " ",
    "  two  blanks\n \n and\tmore \n",
    "\nIt's 12,500 <|endoftext|> <s> naïve 漢字🙂 ½",
    "▁ is no blank",
    "a" * 5000,
    *[" ".join(RANDOM.choices(["the", "The", "Haus,", "unbelievable", "niño", "\n", "x=1"], k=80)) for _ in range(40)],
]


def token_links(encoded: list[tuple[list[int], list[bytes]]]) -> list[tuple[list[int], list[int]]]:
    """Groups of ids between the byte offsets where tokens of both sides end."""
    ends = [[sum(map(len, parts[: i + 1])) for i in range(len(parts))] for _, parts in encoded]
    groups, low = [], 0
    for high in sorted(set(ends[0]) & set(ends[1])):
        groups.append([[t for t, e in zip(ids, at, strict=True) if low < e <= high] for (ids, _), at in zip(encoded, ends, strict=True)])
        low = high
    return groups


def test_token_links_match_brute_force(spark):
    folder = os.environ["TOKENIZER_DIR"]
    files = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    decoder = {}
    for text in map(chr, range(0x250)):  # byte-level letters, learned from one-character texts
        decoder |= zip(first.pre_tokenizer.pre_tokenize_str(text)[0][0] if text else "", text.encode(), strict=True)
    documents, counts = {}, Counter()
    for i, text in enumerate(TEXTS):
        groups = []
        if text and "▁" not in text:
            a = first.encode(f" {text}", add_special_tokens=False).ids
            b = second.encode(text)
            spelt = [re.sub("^<0x(..)>$", lambda m: m[1], second.id_to_piece(t)) for t in b]
            b_bytes = [bytes.fromhex(s) if second.is_byte(t) else s.replace("▁", " ").encode() for t, s in zip(b, spelt, strict=True)]
            a_bytes = [bytes(decoder.get(c, 0xF0) for c in first.id_to_token(t)) for t in a]
            groups = token_links([(a, a_bytes), (b, b_bytes)])
        links = Counter((x, y) for g, h in groups for x in g for y in h)
        documents[i] = (groups, links)
        counts.update(links.keys())
    most = Counter()
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)

    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string").repartition(3)
    index = index_links(docs, *files)
    found = {r.doc_id: r for r in score_documents(index).collect()}
    for i, (groups, links) in documents.items():
        row = found[i]
        assert (row.n_a, row.n_b) == tuple(sum(len(g[side]) for g in groups) for side in (0, 1))
        assert (row.n_groups, row.n_links) == (len(groups), links.total())
        assert row.n_best == sum(n for pair, n in links.items() if counts[pair] == most[pair[0]])
        assert row.count_sum == sum(n * counts[pair] for pair, n in links.items())
        written = ";".join(f"{','.join(map(str, g))}|{','.join(map(str, h))}" for g, h in groups)
        assert row.groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if groups else "")
    every = sum((links for _, links in documents.values()), Counter())
    stored = {(r.a, r.b): (r.n_docs, r.n_links) for r in pair_counts(index).collect()}
    assert stored == {pair: (n, every[pair]) for pair, n in counts.items()}
    assert score_documents(index_links(docs.where("false"), *files)).count() == 0


def test_word_ids_equal_the_library_for_any_letters():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = WordTokenizer(file.read())
    letters = "ALİıßẞǅéÉ漢.,'!?1½ªʼṅ"
    texts = ["ALİ.", *("".join(RANDOM.choices(letters, k=RANDOM.randint(1, 7))) for _ in range(3000))]
    for text, ids in zip(texts, tokenizer.encode(texts), strict=True):
        assert list(memoryview(ids).cast("H")) == tokenizer.library.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("text", ["½", "5² = 25", "Ⅷ", "_ 12"])
def test_numbers_hold_no_letters(text):
    assert not language_id.has_letter(text)
    assert language_id.has_letter(f"{text} é")
