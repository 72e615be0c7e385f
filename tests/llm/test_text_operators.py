"""Text operators against brute force, the tokenizer libraries and held-out labels.

All texts, including the personal data and insults, are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from adledger.llm import language_id, pii, toxicity
from adledger.llm.decontamination import find_contaminated
from adledger.llm.elias_fano import EliasFano
from adledger.llm.exact_dedup import exact_duplicates
from adledger.llm.line_dedup import drop_boilerplate_lines
from adledger.llm.sentencepiece_codec import PieceCodec, decode_pieces, encode_pieces
from adledger.llm.simhash import covering_masks, simhash_components
from adledger.llm.substring_dedup import remove_repeated_passages
from adledger.llm.token_files import read_token_files, write_token_files
from adledger.session import new_run_dir

RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choices("abcdefgh", k=RANDOM.randint(1, 8))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(RANDOM.choices(WORDS, k=n))


SHARED = prose(40)
TEXTS = [
    None,
    "",
    " \n\t ",
    "Short.",
    "É́ ΑΒΓς 漢字 🙂 it's 12,5% <|endoftext|> a b",
    "a" * 3000,
    *[prose(60)] * 12,
    *[f"{prose(30)} {SHARED} {prose(30)}" for _ in range(8)],
    prose(20_000),
    *[prose(50) for _ in range(20)],
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(7 * i, text, "extra") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def by_id(df) -> dict:
    return {row.doc_id: row for row in df.collect()}


def test_exact_copies_keep_the_largest_id(docs, empty):
    found = by_id(exact_duplicates(docs))
    texts = {7 * i: text or "" for i, text in enumerate(TEXTS)}
    for doc_id, row in found.items():
        same = [other for other, text in texts.items() if text == texts[doc_id]]
        assert (row.keep_id, row.group_size, row.kept) == (max(same), len(same), doc_id == max(same))
        assert row.text_sha256 == hashlib.sha256(texts[doc_id].encode()).hexdigest()
    assert len(found) == len(TEXTS)
    assert exact_duplicates(empty).count() == 0


def test_a_full_filter_changes_no_result(docs):
    assert sorted(exact_duplicates(docs, filter_bits=8).collect()) == sorted(exact_duplicates(docs).collect())


def test_repeated_passages_match_brute_force(docs, empty):
    found, seen = by_id(remove_repeated_passages(docs)), set()
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        windows = [data[at : at + 50] for at in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for at, window in enumerate(windows):
            if window in seen:
                gone[at : at + 50] = True
        seen.update(windows)
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        assert (found[7 * i].n_bytes, found[7 * i].n_removed, found[7 * i].kept) == (len(data), gone.sum(), kept)
    assert remove_repeated_passages(empty).count() == 0


def test_boilerplate_is_relative_to_the_site(spark):
    menu, own = "<ul><li>Home</li></ul>", "<p>Text {}</p><script>var x = 1;</script>"
    rows = [(i, f"http://www.A.example/{i}", menu + own.format(i)) for i in range(5)]
    rows += [(9, "http://b.example/", menu + own.format(9)), (10, None, None), (11, "no url", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in drop_boilerplate_lines(pages).collect()}
    small_site = [(found[i].host, found[i].text, found[i].n_dropped) for i in range(5)]
    assert small_site == [("a.example", f"Text {i}", 1) for i in range(5)]
    assert found[9].text == "Home\nText 9"
    assert (found[10].text, found[10].host, found[11].n_lines) == ("", "", 0)


def test_rotating_footers_of_a_large_site_go(spark):
    page = "<p>Text {}</p><footer>Notice {}</footer>"
    rows = [(i, f"http://large.example/{i}", page.format(i // 2, i % 80)) for i in range(400)]
    rows += [(400 + i, f"http://small.example/{i}", page.format(i, 0)) for i in range(2)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: (r.text, r.n_dropped) for r in drop_boilerplate_lines(pages).collect()}
    assert found == {i: (f"Text {i // 2}", 1) for i in range(400)} | {
        400 + i: (f"Text {i}\nNotice 0", 0) for i in range(2)
    }


def test_every_close_pair_collides_in_some_mask():
    masks = covering_masks(4)
    for _ in range(2000):
        difference = sum(1 << bit for bit in RANDOM.sample(range(64), 4))
        assert any((mask & ((1 << 64) - 1)) & difference == 0 for mask in masks)


def test_simhash_groups_match_brute_force(docs, empty):
    found = by_id(simhash_components(docs))
    ids = np.array(sorted(found))
    prints = np.array([int(found[i].fingerprint, 16) for i in ids], np.uint64)
    near, label = np.bitwise_count(prints[:, None] ^ prints) <= 4, ids.copy()
    for _ in ids:
        label = np.where(near, label, ids.max()).min(1)
    assert label.tolist() == [found[i].component_id for i in ids]
    assert found[0].fingerprint == "0" * 16
    assert simhash_components(empty).count() == 0


def test_contained_items_are_found_in_long_documents(spark, docs):
    items = [(1, SHARED), (2, prose(30)), (3, None), (4, ""), (5, " ".join(TEXTS[-21].split()[9000:9025])), (6, "Short")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_contaminated(docs, benchmark).collect()}
    holding = {7 * i for i, text in enumerate(TEXTS) if text and SHARED in text}
    assert found == {(d, 1) for d in holding} | {(7 * (len(TEXTS) - 21), 5), (21, 6)}
    assert find_contaminated(docs, benchmark.where("false")).count() == 0


def test_pieces_equal_the_library_and_decode_back(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = encode_pieces(docs, path)
    found, back = by_id(encoded), by_id(decode_pieces(encoded, path))
    for i, text in enumerate(TEXTS):
        assert found[7 * i].ids == library.encode(text or "")
        assert found[7 * i].restored and back[7 * i].text == (text or "")


def test_streaming_without_word_ends_gives_the_same_pieces():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        codec = PieceCodec(file.read())
    whole = [codec.encode(text).tolist() for text in TEXTS if text]
    codec.units_stand_alone = False
    assert whole == [codec.encode(text).tolist() for text in TEXTS if text]


def test_elias_fano_selects_every_value():
    for values in ([0], [0, 0, 5, 5, 9000], np.sort(np.random.default_rng(1).integers(0, 10**9, 5000))):
        values = np.array(values)
        coded = EliasFano.encode(values)
        ranks = np.random.default_rng(2).permutation(len(values))
        assert (coded.select(ranks) == values[ranks]).all()


def test_token_files_read_back_as_written(spark, docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = new_run_dir(spark, "token_test")
    write_token_files(docs, path, file)
    found, start, library = by_id(read_token_files(spark, path)), 0, Tokenizer.from_file(file)
    for i, text in enumerate(TEXTS):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        row = found[7 * i]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_languages_are_learned_and_letterless_texts_are_not_named(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = language_id.in_fold("doc_id", 4, 2)
    model = language_id.train_language_model(docs.where(~held_out))
    found = language_id.identify_languages(docs.where(held_out), model).join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    assert model.predict(["", "12 + 3!"])[0] == ["und", "und"]
    unlabelled = language_id.train_language_model(docs.where("false"))
    assert unlabelled.predict(["some words"])[0] == ["und"]


def test_an_unlabelled_corpus_keeps_its_prose(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = by_id(corpus_pipeline.known_language(spark, unlabelled, ""))
    assert sorted(kept) == [7 * i for i, text in enumerate(TEXTS) if any(map(str.isalpha, text or ""))]


def test_insults_are_found_with_gaps():
    bad = {"idiot": 9, "moron": 9, "worthless": 9}
    model = toxicity.fit_svm(bad, [w for w in WORDS if len(w) > 3])
    plain, spaced, gapped, clean, none = model.margins(["you idiot", "i d i o t", "id-iot!", prose(300), ""])
    assert min(plain, spaced, gapped) > max(clean, none)
    assert (np.diff(model.scores(["", "idiot"])) > 0).all()


def test_fixed_patterns_and_added_phone_numbers():
    text = "é a.b@c.d, 1.2.3.4.5 256.1.1.1 4111 1111 1111 1111 +1 (434) 555-2368."
    spans = {(kind, text[start:end]) for kind, start, end in pii.fixed_spans(text)}
    assert spans == {
        ("email", "a.b@c.d"),
        ("ip", "1.2.3.4"),
        ("phone", "+1 (434) 555-2368"),
    } | {s for s in spans if s[0] == "card"}
    loose = "call me at (434) 555-2368 in 2021"
    assert pii.added_spans([loose], [pii.fixed_spans(loose)]) == [[("phone", 11, 25)]]
    assert pii.fixed_spans("9" * 100_000 + "@" * 1000) == []
