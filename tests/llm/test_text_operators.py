"""Token counts, quality rules, licences, toxicity and language model on small invented texts."""

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tabspark.llm import language_model, licenses, quality, toxicity, wordhash
from tabspark.llm.ngram_trie import LEVELS, Trie, encode
from tabspark.llm.token_counts import CACHE_SCHEMA, count_tokens
from tabspark.llm.tokenizing import Encoder, tokenizer_file

TOKENIZER = "word_bpe_49k.json"
ODD_TEXTS = [None, "", " \n\t ", "It's we'll 12ab3'd x<|endoftext|>y <|ENDOFTEXT|>", "É×é a—b, x́ İstanbul",
             "日本語123abc,.!?", "a\x85b \x1c c d", "the The THE the\r\nthe", "word " * 30_000]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, text, 7) for i, text in enumerate(ODD_TEXTS)] + [(3, ODD_TEXTS[3], 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words int")


def test_encoder_gives_the_ids_of_the_library():
    definition = tokenizer_file(TOKENIZER)
    library, own = Tokenizer.from_str(definition), Encoder(definition)
    want = [library.encode(text or "", add_special_tokens=False).ids for text in ODD_TEXTS]
    array = pa.array(ODD_TEXTS)
    assert [list(ids) for ids in own.texts_ids(array)] == want
    assert own.count(array).tolist() == [len(ids) for ids in want]


def test_counts_come_from_the_cache_once_stored(spark, texts, tmp_path):
    definition, cache = tokenizer_file(TOKENIZER), str(tmp_path / "cache")
    first = sorted(map(tuple, count_tokens(texts, "text", definition, cache).collect()))
    stored = spark.read.schema(CACHE_SCHEMA).parquet(cache).count()
    assert sorted(map(tuple, count_tokens(texts, "text", definition, cache).collect())) == first
    assert spark.read.schema(CACHE_SCHEMA).parquet(cache).count() == stored == len(ODD_TEXTS) - 2
    library = Tokenizer.from_str(definition)
    assert {row[0]: row[2] for row in first} == {
        i: len(library.encode(text or "", add_special_tokens=False).ids) for i, text in enumerate(ODD_TEXTS)}
    assert len(first) == len(ODD_TEXTS) + 1
    assert count_tokens(texts.limit(0), "text", definition, cache).count() == 0


def test_patterned_words_have_different_hashes():
    one, other = "a", "b"
    for _ in range(10):
        one, other = one + other, other + one
    assert wordhash.hash_text(one) != wordhash.hash_text(other)
    definition = tokenizer_file(TOKENIZER)
    library = Tokenizer.from_str(definition)
    assert [list(x) for x in Encoder(definition).texts_ids(pa.array([one, other]))] == [
        library.encode(x, add_special_tokens=False).ids for x in (one, other)]


def brute_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    number = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if number[run] > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered))


def test_quality_measures_match_their_definition(spark):
    cases = ODD_TEXTS + ["a b c d e f g h a b c d e f g h", "a b c d e f g h i\na b c d e f g h i\n\na b", "x " * 12 + "# y\r\n#"]
    df = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    for row in quality.judge(df).collect():
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == brute_measures(row.text)
    assert quality.judge(df.limit(0)).count() == 0


def test_quality_keeps_prose_with_its_own_columns(spark):
    prose = "The cat and the dog went to the river, and it was cold for the two of them on that day in the hills."
    cases = [(1, prose, 5), (2, None, 5), (3, "### *** " * 20 + prose, 5), (4, prose, 5)]
    kept = quality.keep_good(spark.createDataFrame(cases, "doc_id long, text string, n_words int"))
    assert sorted(map(tuple, kept.collect())) == [(1, prose, 5), (4, prose, 5)]


@pytest.mark.parametrize("text", [
    "Старый рыбак каждое утро выходил к реке, чтобы проверить сети, а потом долго сидел на берегу и смотрел, как над водой поднимается туман.",
    "Stary rybak każdego ranka szedł nad rzekę, żeby sprawdzić sieci, a potem długo siedział na brzegu i patrzył, jak nad wodą unosi się mgła.",
    "Yaşlı balıkçı her sabah ağlarını kontrol etmek için nehre iner, sonra uzun süre kıyıda oturur ve suyun üzerinde yükselen sisi izlerdi, çok sessizdi burası."])
def test_quality_keeps_prose_in_other_languages(spark, text):
    assert quality.keep_good(spark.createDataFrame([(1, text)], "doc_id long, text string")).count() == 1


def test_licences_find_phrases_and_template_spans(spark):
    mit = licenses.TEMPLATES["mit-text"]
    cases = [(1, "Released under the MIT License. See CC BY or the MIT  license"), (2, None), (3, "nothing of the software here"),
             (4, "intro " + mit.upper().replace(",", ";").replace("DEAL IN", "deal freely in")), (5, "apache"), (6, "license by cc")]
    df = spark.createDataFrame(cases, "doc_id long, text string")
    got = {row.doc_id: row for row in licenses.scan_licenses(df).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (3, 3, 10, "cc-by,mit")
    assert got[1].labels == "cc-by,mit,mit-release"
    assert (got[4].n_base, got[4].labels, got[4].spans[0].first) == (0, "mit-text", 1)
    assert all((got[k].n_base, got[k].first_word, got[k].labels, got[k].score) == (0, None, "", 0.0) for k in (2, 3, 5, 6))


def test_suffix_automaton_gives_the_longest_known_runs():
    rng = np.random.default_rng(3)
    templates = [rng.integers(0, 4, 30).tolist() for _ in range(5)]
    automaton, text = licenses.SuffixAutomaton(templates), rng.integers(0, 4, 200).tolist()
    runs = {tuple(t[i:j]) for t in templates for i in range(30) for j in range(i + 1, 31)}
    for end, (_, length) in enumerate(automaton.statistics(text), 1):
        assert length == max((k for k in range(1, end + 1) if tuple(text[end - k:end]) in runs), default=0)


def test_toxicity_learns_made_up_insults(spark):
    # Invented words stand for insults and for harmless text.
    rng = np.random.default_rng(5)
    words = ["lomi", "teran", "opsel", "darin", "wexa", "mirtol", "quand", "sefi"]
    rows = [(i, " ".join([*rng.choice(words, 30), *(["grolblax"] if i % 3 == 0 else [])]), int(i % 3 == 0)) for i in range(300)]
    rows += [(1000, None, 0), (1001, "", None), (1002, "grolblax", 7)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(df.where("doc_id % 5 <> 0"))
    got = {row.doc_id: row.score for row in toxicity.score(df, model).collect()}
    assert len(got) == len(rows) and all(0 <= x <= 1 for x in got.values())
    assert all((got[i] >= 0.5) == (i % 3 == 0) for i in range(0, 300, 5))
    assert got[1000] == got[1001] < 0.5 < got[1002]
    copies = spark.createDataFrame([(i, rows[3][1], 1) for i in range(2000, 2400)], df.schema)
    again = toxicity.fit(df.where("doc_id % 5 <> 0").union(copies))
    assert (again.grams == model.grams).all() and np.allclose(again.weights, model.weights, atol=1e-3)
    assert toxicity.score(df.limit(0), model).count() == 0
    nothing = toxicity.fit(df.limit(0))
    assert {row.score for row in toxicity.score(df, nothing).collect()} == {0.5}


def test_regression_finds_the_least_loss():
    rng = np.random.default_rng(3)
    has, y, scale = rng.random((400, 12)) < 0.3, rng.integers(0, 2, 400), rng.normal(size=12)
    weights, bias = toxicity.logistic(has.sum(axis=1), np.nonzero(has)[1], scale, y, 0.5)
    p = 1 / (1 + np.exp(-(has * scale @ weights + bias)))
    assert np.abs((has * scale).T @ (p - y) + 0.5 * weights).max() < 0.1 and abs((p - y).sum()) < 0.1


def test_trie_returns_what_it_stores():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 48, 5000, dtype=np.uint64))
    counts = np.arange(len(keys)) % 150 + 1
    trie = Trie(keys[::2], counts[::2])
    assert (LEVELS[trie.look_up(keys[::2])] == counts[::2]).all()
    assert not trie.look_up(keys[1::2]).any() and not Trie(keys[:0], counts[:0]).look_up(keys).any()


def test_language_model_counts_have_no_ceiling():
    blocks, most = 3, 2**32 - 1
    counts = [np.array([x, 1], np.uint32).tobytes() for x in (most,) * blocks]
    keys = np.array([5, 9], np.uint64)
    asked = lambda coded: pa.table({"shard": [0] * blocks, "block": list(range(blocks)), "keys": [coded] * blocks, "counts": counts})
    words = language_model.answer_words(asked(keys.tobytes()))["answer"].to_pylist()
    assert np.frombuffer(words[0], np.int64).tolist() == [blocks * most, blocks]
    pairs = language_model.answer_pairs(asked(encode(keys)))["answer"].to_pylist()
    assert LEVELS[np.frombuffer(pairs[0], np.uint16)] == pytest.approx([blocks * most, blocks], rel=2e-3)
    trie = Trie(keys, np.array([1_500_000, 14_000_000]))
    assert LEVELS[trie.look_up(keys)] == pytest.approx([1_500_000, 14_000_000], rel=2e-3)


def test_language_model_prefers_familiar_order(spark):
    rng = np.random.default_rng(2)
    ring = "one two three four five six seven eight nine ten".split()
    cycle = lambda k: " ".join(ring[(k + i) % 10] for i in range(20))
    rows = [(i, cycle(i), False) for i in range(200)] + [(900, cycle(3), True), (901, " ".join(rng.permutation(cycle(3).split())), True),
                                                        (902, None, True), (903, "Unknown ONE", True), (None, "", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    got = {row.doc_id: row for row in language_model.score_texts(df).collect()}
    assert len(got) == len(rows) and got[900].score > got[901].score + 10
    assert abs(got[900].base_score - got[901].base_score) < 1e-9
    assert (got[902].n_tokens, got[903].n_tokens, got[903].n_known, got[900].train_tokens) == (1, 3, 2, 200 * 21 + 1)
    total, types = 200 * 21 + 1, 11
    assert got[902].base_score == pytest.approx(np.log10((201 + 0.1) / (total + 0.1 * (types + 1))))
    assert language_model.score_texts(df.limit(0)).count() == 0


def test_tokenizer_folder_may_be_named():
    assert tokenizer_file(TOKENIZER, os.environ["TOKENIZER_DIR"]) == tokenizer_file(TOKENIZER)
