"""Encoders, packing, classifiers, URL and quality rules, personal data and vector search on small rows."""

import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tickflow.llm import (
    host_reputation, host_rules, linear, packing, personal_data, piece_encoding, quality_classifier, queries, repeated_passages, toxicity,
    vantage_search)

ODD = ["", " ", "\n", "a  b \n\n c\t", "é ﬁ　😀\x00", "<|endoftext|> x", "▁ ▁▁a", "x" * 3000, "don't we'LL 12ab", " \x1c\x85\xa0 z "]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ.get("TOKENIZER_DIR", ""), name)


needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")


@needs_tokenizers
@settings(max_examples=200, deadline=None)
@given(st.one_of(st.sampled_from(ODD), st.text(max_size=60), st.text("ab the.\n▁1é ", max_size=60)))
def test_encoders_match_their_libraries(text):
    model = piece_encoding.model(tokenizer_file("piece_bpe_32k.model"))
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    assert model.encode(text) == library.encode(text)
    assert model.decode(model.encode(text)) == library.decode(library.encode(text))
    own = packing.tokenizer(tokenizer_file("byte_bpe_50k.json"))
    assert own.encode(text).tolist() == own.library.encode(text, add_special_tokens=False).ids


@needs_tokenizers
def test_sequences_are_full_and_hold_every_piece(spark):
    rng = random.Random(1)
    rows = [(k, " ".join(rng.choices(["the", "of", "and"], k=rng.randint(0, 90)))) for k in range(300)] + [(None, None), (5, "the"), (5, "the")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    pieces = packing.tokenized_pieces(docs, tokenizer_file("byte_bpe_50k.json"), 32, 2)
    found = packing.pack(spark, pieces, 32).collect()
    assert sorted((r.doc_id or -1, r.piece, r.ids_crc32) for r in found) == sorted((r.doc_id or -1, r.piece, r.ids_crc32) for r in pieces.collect())
    assert all(zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length for r in found)
    sequences = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 32
    assert len(sequences) <= -(-sum(r.length for r in found) // 32) + 1
    assert packing.pack(spark, pieces.limit(0), 32).count() == 0


def test_exact_fills_match_all_combinations():
    rng = random.Random(4)
    for _ in range(30):
        free = np.array([0, *(rng.choice([0, 0, 1, 2]) for _ in range(24))])
        fills = packing.ExactFills(np.flatnonzero(free).tolist())
        while free.any():  # counts only fall
            stock = [x for x, n in enumerate(free.tolist()) for _ in range(n)]
            for total in range(1, 25):
                possible = [n for n in (1, 2, 3) if any(sum(x) == total for x in itertools.combinations(stock, n))]
                found = fills.find(total, free)
                assert (len(found) if found else None) == min(possible, default=None)
                assert not found or (sum(found) == total and all(free[x] >= found.count(x) for x in found))
            free[rng.choice(stock)] -= 1


def test_rules_and_reputation(spark):
    urls = ["http://A.Example.net/en/1?x", "https://example.net/fr", "http://x.net", "ftp://b.example.com/de/", None, "no scheme", "http://good.org/a#b"]
    bad = [(100 + k, f"http://bad.test/{k}") for k in range(60)]
    pages = spark.createDataFrame([*enumerate(urls), *bad], "page_id long, url string")
    rules = [host_reputation.Rule(a, b) for a, b in {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block"}.items()]
    found = {r.page_id: r for r in host_reputation.judge(pages, pages.url.contains("bad"), rules).collect()}
    got = [(found[k].host, found[k].path, found[k].rule, found[k].verdict) for k in range(7)]
    assert got == [("a.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "/fr", "net/", "block"), ("x.net", "", None, "allow"),
                   ("b.example.com", "/de/", "example.com/de/", "block"), ("", "", None, "allow"), ("", "", None, "allow"), ("good.org", "/a", None, "allow")]
    assert {found[k].verdict for k, _ in bad} == {"block"}


def test_hosts_far_above_the_overall_rate_are_blocked(spark):
    rng = random.Random(6)
    shares = {f"good{k}.test": 0.08 for k in range(40)} | {f"bad{k}.test": 0.4 for k in range(4)}
    rows = [(host, rng.random() < share) for host, share in shares.items() for _ in range(60)]
    pages = spark.createDataFrame([(k, f"http://{host}/{k}", bad) for k, (host, bad) in enumerate(rows)], "page_id long, url string, bad boolean")
    found = {(r.host, r.verdict) for r in host_reputation.judge(pages, pages.bad, []).collect()}
    assert found == {(host, "block" if host.startswith("bad") else "allow") for host in shares}


def test_hosts_with_unwanted_addresses_are_blocked(spark, tmp_path):
    # Made-up addresses and pages.
    hosts = {"m.casino-win.test": "/", "www.cheap-pills.test": "/", "forum.test": "/poker/", "news.test": "/", "adult-education.test": "/", "essex.test": "/"}
    rows = [(f"http://{host}{path if k % 3 else '/'}{k}?ref=casino", "#" * 9 if k % 12 == 0 else "<p>text</p>")
            for host, path in hosts.items() for k in range(40)]
    rows += [(f"http://shop{k % 20}.test/{'casino' if k % 41 == 0 else k}", "<p>text</p>") for k in range(800)] + [(None, None)]
    spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    blocked = {r.host for r in queries.judged_pages(spark, str(tmp_path)).filter("verdict = 'block'").collect()}
    assert blocked == {"m.casino-win.test", "www.cheap-pills.test", "forum.test"}


def test_counts_match_a_direct_count(spark):
    rng = random.Random(2)
    texts = [None, "", "a b", "x x x x", *("".join(rng.choices(["a ", "b ", "# ", "\n", "é<", "\t"], k=rng.randint(1, 80))) for _ in range(60))]
    docs = spark.createDataFrame([(k, "s", text) for k, text in enumerate(texts)], "doc_id long, source string, text string")
    found = {r.doc_id: r for r in host_rules.judge(spark, docs, "source").collect()}
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        covered = {i + d for i, run in enumerate(runs) if runs.count(run) > 1 for d in range(3)}
        assert [found[k][name] for name in host_rules.COUNTS] == [
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len({*lines}), len(covered)]


def test_hosts_full_of_junk_are_dropped(spark):
    rng = random.Random(7)

    def words(n):
        return ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]

    # Made-up texts that pass the rules for single texts.
    kinds = {"plain": lambda: " ".join(words(80)), "symbols": lambda: " ".join(f"{word}$$" for word in words(80)),
             "lines": lambda: " ".join(words(80)) + "\nmore\nhome" * 5, "long": lambda: " ".join(word * 3 for word in words(80))}
    rows = [(source, make()) for source, make in kinds.items() for _ in range(40)] + [(f"site{k % 5}", kinds["plain"]()) for k in range(200)]
    docs = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "doc_id long, source string, text string")
    found = host_rules.judge(spark, docs, "source").collect()
    assert not any(r.base_failed for r in found)
    assert {r.source for r in found if not r.kept} == {"symbols", "lines", "long"}


def test_strict_personal_data():
    # Made-up addresses and numbers.
    text = "to a.b@c-d.example.com, 10.0.0.255 and 10.0.0.256; +1 (555) 010-9999, 4111 1111 1111 1111 or 4111 1111 1111 1112"
    assert [(kind, text[a:b]) for kind, a, b in personal_data.strict_spans(text)] == [
        ("email", "a.b@c-d.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choices("a@.-_ ", k=14))
        assert [x[1:] for x in personal_data.strict_spans(text)] == [m.span() for m in email.finditer(text)], text


def test_ids_in_even_steps_are_spread(spark):
    ids = [*range(0, 1_000_000, 1000), -1, -(2**63), 2**63 - 1]
    docs = spark.createDataFrame([(k, "text") for k in ids], "doc_id long, text string")
    found = {r.doc_id: r.home for r in docs.select("doc_id", repeated_passages.home_of(100).alias("home")).collect()}
    assert [found[k] for k in ids] == repeated_passages.homes_of(np.array(ids), 100).tolist()
    assert max(np.bincount([*found.values()], minlength=100)) < 40
    passage = " ".join(f"w{k}" for k in range(20))
    rows = [(1000 * k, f"own{k} {passage}") for k in range(30)]
    cut = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 20).collect()
    assert {r.doc_id: r.n_removed for r in cut} == {1000 * k: 20 * (k > 0) for k in range(30)}


def test_redaction_keeps_rows(spark):
    docs = spark.createDataFrame([(1, "mail x@y.org now", "k"), (None, None, None)], "doc_id long, text string, spans string")
    assert {tuple(r) for r in personal_data.redact(docs, None).collect()} == {(1, "mail [EMAIL] now", "k"), (None, None, None)}
    assert personal_data.train(docs.limit(0)) is None


def test_rare_personal_data_is_learnt(spark):
    # Made-up addresses among many numbers that aren't personal.
    rows = [(k, f"version {k % 90}.{1000000 + 7 * k} of the list") for k in range(4000)]
    rows += [(5000 + k, f"please write to name{k}.own@site{k}.example.com today") for k in range(40)]
    model = personal_data.train(spark.createDataFrame(rows, "doc_id long, text string"), most=40)
    text = "please write to some.one at site.example.com today"
    assert model is not None and model.thresholds["email"] <= 1
    assert [kind for kind, *_ in model.further(text, [])] == ["email"]


def test_loose_notations_are_found_where_they_are_common(spark):
    """Made-up addresses and numbers, half of them loosely written, among sentences and numbers that aren't personal."""
    rng = random.Random(8)
    name = lambda: "".join(rng.choices("abcdefghiklmnoprstu", k=7))
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    personal = {
        "email": [lambda: f"{name()}@{name()}.example.com", lambda: f"{name()} at {name()} dot com", lambda: f"{name()} [at] {name()}.org"],
        "phone": [lambda: f"+1 (555) {digits(3)}-{digits(4)}", lambda: f"(555) {digits(3)}-{digits(4)}"],
        "secret": [lambda: f'token = "{rng.randbytes(16).hex()}"', lambda: rng.randbytes(12).hex().upper()],
    }
    clean = [lambda: f"they met at {name()}. Then it was over", lambda: f"on 2024-0{rng.randint(1, 9)}-1{digits(1)} at noon", lambda: f"version 2.{digits(3)}.{digits(4)}",
             lambda: f"see /{name()}-{name()}-{name()}-2024", lambda: f"$ {digits(2)}.{digits(3)}.{digits(3)} in all"]
    rows = [(kind, turn, f"{name()} {name()} {make()} {name()} {name()}") for kind, ways in personal.items() for turn, make in enumerate(ways) for _ in range(250)]
    rows += [("", 0, f"{name()} {name()} {make()} {name()}") for make in clean for _ in range(250)]
    docs = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "doc_id long, kind string, way int, text string")
    found = personal_data.find(docs, personal_data.train(docs)).collect()
    loose = [r for r in found if r.way or r.kind == "secret"]
    for kind in personal:
        own = [r for r in loose if r.kind == kind]
        assert sum(any(x.kind == kind for x in r.spans) for r in own) > 0.8 * len(own), kind
    assert sum(bool(r.spans) for r in found if not r.kind) <= 0.01 * 250 * len(clean)


def test_classifiers_learn_and_take_odd_rows(spark):
    rng = random.Random(4)
    plain, marked = [f"word{k}" for k in range(50)], ["vile", "vilest"]
    rows = [(k, " ".join(rng.choices(plain, k=20) + marked[:k % 2])) for k in range(400)] + [(None, None), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2, k % 2) for k in range(300)] + [(1, None, None)], "doc_id long, quality int, rude int")
    scores = quality_classifier.score(docs, quality_classifier.train(docs, labels)).collect()
    assert len(scores) == len(rows)
    assert all((r.score > 0.5) == (r.doc_id % 2 == 1) for r in scores if r.doc_id is not None and r.doc_id >= 300)
    chain = toxicity.train(docs, labels.selectExpr("doc_id", "rude", "quality as toxic"))
    assert all((r.toxic > 0.5) == (r.doc_id % 2 == 1) for r in toxicity.score(docs, chain).collect() if r.doc_id is not None and r.doc_id >= 300)
    assert not quality_classifier.train(docs, labels.limit(0)).any()
    assert linear.style_features(b"").size == 0


def test_exact_search_matches_all_products(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(900, 8)).astype(np.float32)
    vectors[100:160] = vectors[100]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(1000, None), (1020, [0.0] * 8), (1040, [float("nan")] * 8), (None, [1.0] * 8)]
    found = vantage_search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id % 20 = 0", 5, shard_rows=400, reach=1.0)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    exact = vectors.astype(np.float64)
    for query in range(0, 900, 20):
        scores = np.round(exact @ exact[query], 12)
        assert got[query] == [k for k in np.lexsort((np.arange(900), -scores)).tolist() if k != query][:5]
    assert set(got) == set(range(0, 900, 20))


def test_trees_skip_most_of_clustered_vectors(spark):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(60, 48))[rng.integers(0, 60, 9000)] + 0.4 * rng.normal(size=(9000, 48))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    tree, queries = vantage_search.VantageTree(vectors), vectors[::45]
    reach = vantage_search.least_reach(tree, queries[::2], 10, 0.95)
    exact = tree.search(queries[1::2], 10, 1.0)[0]
    before = tree.compared
    found = tree.search(queries[1::2], 10, reach)[0]
    assert tree.compared - before < 0.4 * len(queries[1::2]) * len(vectors)
    assert np.mean([len({*a} & {*b}) / 10 for a, b in zip(exact.tolist(), found.tolist(), strict=True)]) >= 0.9

    rows = spark.createDataFrame([(k, x.tolist()) for k, x in enumerate(vectors)], "vec_id long, embedding array<double>")
    searched = {}
    for r in vantage_search.nearest(rows, "vec_id % 100 = 0", 10, shard_rows=4000).collect():
        searched.setdefault(r.query_id, set()).add(r.vec_id)
    scores = vectors[::100] @ vectors.T
    best = [[x for x in order if x != 100 * k][:10] for k, order in enumerate(np.argsort(-scores, axis=1)[:, :11].tolist())]
    assert np.mean([len(searched[100 * k] & {*own}) / 10 for k, own in enumerate(best)]) >= 0.9
