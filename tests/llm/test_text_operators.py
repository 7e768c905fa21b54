"""Text-preparation operators on small made-up rows, odd ones included, against plain Python."""

import base64
import json
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidepool.llm import decontamination, line_dedup, mixing, ngram_join, quality, secrets, token_counts, toxicity, urls, vectors

SCHEMA = "doc_id long, text string, source string, size string"
WORDS = [f"w{i}" for i in range(400)]


def prose(start: int, count: int = 60) -> str:
    first = start * 7919 % 397
    return " ".join(WORDS[(first + i * i + i * (first % 7 + 1)) % 400] for i in range(count))


def frame(spark, rows):
    """Rows (doc_id, text, source); `size` is an extra column whose name an operator uses itself."""
    return spark.createDataFrame([(*row, "kept") for row in rows], SCHEMA)


ODD = [(1, None, None), (2, "", "a"), (None, prose(90), "b"), (3, "one", "a"), (3, "one", "a"), (4, "long " * 30000, "b")]


def word_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_ngram_join_matches_all_pairs(spark):
    rows = ODD + [(10 + i, prose(i // 3, 80) + f" x{i}" * (i % 4), "a") for i in range(24)]
    # a family too large for pairs: variants that differ in a few words each
    base = prose(70, 120).split()
    rows += [(100 + i, " ".join(w if j % 40 != i % 40 else f"v{i}" for j, w in enumerate(base)), "a") for i in range(70)]
    sets, group = [word_set(text) for _, text, _ in rows], list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    want = {}
    for row, g in zip(rows, group):
        want[g] = min(want.get(g, 10**9), row[0] if row[0] is not None else 10**9)
    got = {(r.doc_id, r.n_shingles): r.component_id for r in ngram_join.near_duplicates(frame(spark, rows)).collect()}
    for row, s, g in zip(rows, sets, group):
        assert got[row[0], len(s)] == (row[0] if not s or want[g] == 10**9 else want[g])
    kept = ngram_join.drop_near_duplicates(frame(spark, rows))
    assert kept.columns == ["doc_id", "text", "source", "size"]
    assert kept.count() == len({g for g, s in zip(group, sets) if s}) + sum(not s for s in sets)


def test_line_dedup_keeps_the_largest_id(spark):
    shared = "this line is long enough to count as a shared line"
    rows = ODD + [(i, f"own {i}\n  {shared.upper() if i % 2 else shared}\t\nend", "a") for i in range(20, 26)]
    rows += [(i, "too rare but long enough to count as a shared line", "a") for i in range(30, 34)]
    got = {r.doc["doc_id"]: r for r in line_dedup.drop_shared_lines(frame(spark, rows)).collect()}
    assert [got[i].text for i in range(20, 25)] == [f"own {i}\nend" for i in range(20, 25)]
    assert got[25].n_dropped == 0 and got[30].n_dropped == 0 and got[1].text is None and got[1].n_lines == 1


def test_mixing_reaches_its_targets(spark):
    rows = ODD + [(i, prose(i, 5 + i % 50), "abc"[i % 3] if i % 7 else None) for i in range(10, 900)]
    mixed = mixing.mix_counts(frame(spark, rows)).collect()
    assert len(mixed) == len(rows) and all(r.taken <= 2 * r["size"] for r in mixed)
    total = sum(r["size"] for r in mixed)
    targets = {r.source: r.target for r in mixed}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        if source != "b":  # one document holds most of its words
            assert sum(r.taken for r in mixed if r.source == source) == pytest.approx(target, rel=0.05)
    assert mixing.mix_documents(frame(spark, rows)).count() == sum(r.copies for r in mixed)


def test_secrets_are_found_and_confirmed():
    # all credentials here are made up for the test
    def part(value):
        return base64.urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")

    token = f"{part({'alg': 'HS256'})}.{part({'sub': 'x'})}.c2ln"
    fields = b"\x02\x01\x00" + b"\x02\x10" + bytes(range(1, 17)) + b"\x02\x08" + bytes(range(1, 9))
    key = base64.b64encode(b"\x30" + bytes([len(fields)]) + fields).decode()
    text = f"é API_KEY = 'abcd1234' token: short {token} {key} {'0af1' * 8} AKIA{'A1' * 8}"
    found = [(secrets.KINDS[kind], text[start:end]) for start, kind, end in secrets.find_secrets(text)]
    assert found == [("assign", "API_KEY = 'abcd1234"), ("token", token), ("key", key), ("hex", "0af1" * 8), ("access", "AKIA" + "A1" * 8)]
    assert not secrets.is_key(base64.b64decode(key)[:-1]) and secrets.find_secrets(None) == []


def test_secret_scan_copes_with_deep_nesting_and_long_runs():
    # made-up inputs: 1,200 fields inside each other, and a megabyte of token starts
    nested = b"\x02\x01\x00"
    for _ in range(1200):
        size = len(nested)
        nested = b"\x30\x83" + size.to_bytes(3, "big") + nested
    assert not secrets.is_key(nested)
    assert secrets.find_secrets("x " + base64.b64encode(nested).decode()) == []
    header, payload = (base64.urlsafe_b64encode(json.dumps(part).encode()).decode().rstrip("=") for part in ({"alg": "none"}, {"sub": "me"}))
    start = "eyJ" * 350_000
    text = f"{start} {start}.eyJx.{header}.{payload}.sig"
    (found,) = [text[start:end] for start, kind, end in secrets.find_secrets(text) if secrets.KINDS[kind] == "token"]
    assert found == f"{header}.{payload}.sig"


def test_label_model_keeps_its_classes_at_any_size():
    """Most documents differ by another trait (voters 4 to 7) than the labelled one (voters 0 to 3)."""
    rng = np.random.default_rng(5)
    toxic, other = rng.random(4000) < 0.1, rng.random(4000) < 0.5
    votes = np.concatenate([
        rng.random((4000, 4)) < np.where(toxic, 0.7, 0.02)[:, None], rng.random((4000, 4)) < np.where(other, 0.9, 0.05)[:, None]], axis=1)
    patterns, places = np.unique(votes, axis=0, return_inverse=True)
    known = np.zeros((2, len(patterns)))
    np.add.at(known, (toxic[:600].astype(int), places[:600]), 1)
    rates = []
    for times in (1, 1000, 10**8):
        model = toxicity.LabelModel.fit(patterns.astype(float), np.bincount(places) * float(times), known)
        found = model.posterior(votes.astype(float)) >= 0.5
        assert (found == toxic).mean() > 0.95
        rates.append(model.rates)
    assert np.allclose(rates[0], rates[2], atol=0.01)


def test_benchmark_items_are_found_in_place(spark):
    items = spark.createDataFrame([(1, prose(5, 30)), (2, prose(6, 14)), (3, None)], "item_id long, text string")
    rows = ODD + [(10, f"{prose(1, 50)} {prose(5, 30).upper()} {prose(2, 40)}", "a"), (11, prose(6, 14), "a"), (12, prose(1, 90), "a")]
    marked = decontamination.mark_items(frame(spark, rows), items).select("doc.doc_id", F.explode("items").alias("i")).select("doc_id", "i.*")
    assert sorted((r.doc_id, r.item_id, r.first_word, r.end_word) for r in marked.collect()) == [(10, 1, 50, 80), (11, 2, 0, 14)]


@pytest.mark.parametrize("items_a_pass", [20_000, 2])
def test_near_copies_of_items_with_shared_text_are_found(spark, monkeypatch, items_a_pass):
    monkeypatch.setattr(decontamination, "ITEMS_A_PASS", items_a_pass)
    passage = " ".join(f"p{i}" for i in range(25))
    repeated = [(i, " ".join(f"r{j}" for j in range(50))) for i in range(5)]
    questions = [(10 + i, f"{passage} " + " ".join(f"q{i}x{j}" for j in range(25))) for i in range(5)]
    items = spark.createDataFrame(repeated + questions, "item_id long, text string")
    docs = [(1, repeated[0][1].replace("r20", "changed"), "a"), (2, questions[0][1].replace("p12", "changed"), "a"),
            (3, questions[1][1].replace("q1x12", "changed"), "a"), (4, passage, "a")]
    marked = decontamination.mark_items(frame(spark, docs), items).select("doc.doc_id", F.explode("items").alias("i")).select("doc_id", "i.*")
    got = {(r.doc_id, r.item_id): round(r.similarity, 3) for r in marked.collect()}
    assert set(got) == {(1, i) for i in range(5)} | {(2, 10), (3, 11)}
    assert got[1, 0] == got[3, 11] == round(41 / 51, 3) < got[2, 10]


def test_items_found_equal_a_comparison_with_every_window():
    draw = np.random.default_rng(4)
    start = "one heading that all items share"
    texts = [f"{start} " + " ".join(f"t{n}" for n in draw.integers(0, 300, size)) for size in draw.integers(1, 60, 80)] + ["only three words", "", None]
    index = decontamination.ItemIndex(list(range(len(texts))), texts, (np.zeros(0, np.uint64), np.zeros(0, np.int64)))
    docs = ["only three words", start, start * 40, ""]
    for place in range(0, 80, 2):
        words = texts[place].split()
        words[len(words) // 2] = "changed"
        docs.append(f"{start} some words before {' '.join(words)} {texts[place + 1]} and after")
    for doc in docs:
        words, bounds = decontamination.word_hashes(*decontamination.text_bytes(pa.array([doc])))
        got = {item: round(alike, 9) for item, _, _, alike in index.matches(words, 0.8)}
        expected = {}
        for item, text in enumerate(texts):
            size, every = len((text or "").split()), doc.split()
            windows = [word_set(" ".join(every[i : i + size])) for i in range(max(1, len(every) - size + 1))] if size else []
            best = max((len(w & word_set(text)) / len(w | word_set(text)) for w in windows), default=0)
            if best >= 0.8:
                expected[item] = round(best, 9)
        assert got == expected


def test_token_counts_match_the_tokenizer():
    from tokenizers import Tokenizer, models

    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL_FILE)
    pieces, model = token_counts.read_pieces(path), SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    exact = Tokenizer(models.Unigram([(n, pieces.get(n, -1e9)) for n in names], unk_id=0, byte_fallback=True))
    counter = token_counts.TokenCounter(pieces)
    for text in (prose(3), "  two  spaces\n\nénormément ☃ 日本語\t!", "a" * 50, "An ordinary sentence, with marks."):
        assert counter.count(text) == len(exact.encode("▁" + text.replace(" ", "▁")).ids)
    assert counter.count(None) == counter.count("") == 0


def test_urls_take_the_longest_rule(spark):
    cases = {
        "https://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://x.net/de/": ("x.net", "/de/", "net/", "block"), "http://example.com/de/a#b": ("example.com", "/de/a", "example.com/de/", "block"),
        "nothing": ("", "", None, "allow"), None: ("", "", None, "allow"), "http://internet/": ("internet", "/", None, "allow"),
    }
    pages = spark.createDataFrame([(url, "kept") for url in cases], "url string, host string")
    for r in urls.judge_urls(pages).collect():
        assert (r.host, r.path, r.rule, r.verdict) == cases[r.page["url"]]


def test_templates_are_rejected_by_their_labels(spark):
    rows = [("h", f"/ads/{i}", "block" if i < 30 else None) for i in range(40)] + [("h", f"/news/{i}", "allow" if i < 30 else None) for i in range(40)]
    got = urls.learn_templates(spark.createDataFrame(rows, "host string, path string, label string")).collect()
    assert {(r.template, r.rejected) for r in got} == {("/ads/*", True), ("/news/*", False)}


def test_templates_differ_at_any_depth(spark):
    rows = [("h", f"/a/b/c/d/e/f/{kind}/{i}", kind) for kind in ("allow", "block") for i in range(30)] + [("h", "/a/" + "x/" * 50, None)]
    got = {(r.path.split("/")[7], r.template, r.rejected) for r in urls.learn_templates(spark.createDataFrame(rows, "host string, path string, label string")).collect()}
    assert got == {("allow", "/a/b/c/d/e/f/allow/*", False), ("block", "/a/b/c/d/e/f/block/*", True), ("x", "/a/*/**", False)}


@pytest.mark.parametrize("sections", [5, 30])
def test_blocked_section_says_nothing_about_others(spark, sections):
    names = ["de"] * 30 + ["en"] * 60 + [f"s{i}" for i in range(sections) for _ in range(2)]
    pages = spark.createDataFrame([(f"http://example.com/{name}/{i}",) for i, name in enumerate(names)], "url string")
    got = {(r.path.split("/")[1], r.verdict) for r in urls.judge_urls(pages).collect()}
    assert got == {("de", "block"), ("en", "allow")} | {(f"s{i}", "allow") for i in range(sections)}


def test_rare_blocked_section_says_nothing_about_others(spark):
    names = ["de"] * 30 + [f"s{i}" for i in range(50) for _ in range(20)]
    pages = spark.createDataFrame([(f"http://example.com/{name}/{i}",) for i, name in enumerate(names)], "url string")
    assert {r.path[:4] for r in urls.judge_urls(pages).where("verdict = 'block'").collect()} == {"/de/"}


def test_vectors_match_brute_force(spark):
    import numpy as np

    draw = np.random.default_rng(1)
    points = np.repeat(draw.normal(size=(60, 16)), 4, axis=0) + draw.normal(size=(240, 16)) * 0.02
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0]), (904, [None] * 16)]
    units = points / np.linalg.norm(points, axis=1, keepdims=True)
    links = (units @ units.T >= 0.95).sum(1) - 1
    got = {r.id: r for r in vectors.near_vectors(spark.createDataFrame(rows, "id long, vector array<double>")).collect()}
    assert [got[i].n_links for i in range(240)] == links.tolist()
    assert all(got[i].component_id == i // 4 * 4 for i in range(240)) and all(got[i].n_links == 0 for i in range(900, 905))


def test_common_vectors_are_compared_in_small_groups(spark, monkeypatch):
    import numpy as np

    close = vectors._close

    def small(table, width, cosine):
        assert table.num_rows <= 150
        return close(table, width, cosine)

    monkeypatch.setattr(vectors, "CELL", 50)
    monkeypatch.setattr(vectors, "_close", small)
    draw = np.random.default_rng(2)
    base = draw.normal(size=(3, 16))
    points = np.concatenate([np.repeat(base[:1], 200, axis=0), base[1] + draw.normal(size=(200, 16)) * 0.01, draw.normal(size=(200, 16))])
    units = points / np.linalg.norm(points, axis=1, keepdims=True)
    links = (units @ units.T >= 0.95).sum(1) - 1
    got = {r.id: r for r in vectors.near_vectors(spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id long, vector array<double>")).collect()}
    assert [got[i].n_links for i in range(600)] == links.tolist()
    assert {got[i].component_id for i in range(200)} == {0} and {got[i].component_id for i in range(200, 400)} == {200}


@pytest.mark.parametrize("kind", ["toxic", "quality"])
def test_scores_separate_held_out_rows(spark, kind):
    # made-up insults and made-up junk
    def text(i):
        if i % 4:
            return prose(i)
        return prose(i, 40) + " grumblehead snotling" * 3 if kind == "toxic" else " ".join(w + "***" for w in prose(i, 40).split())

    rows = ODD + [(i, text(i), "a") for i in range(10, 610)]
    docs = frame(spark, rows)
    labels = spark.createDataFrame([(i, int((i % 4 == 0) == (kind == "toxic"))) for i in range(10, 400)], f"doc_id long, {kind} int")
    fit, score = (toxicity.fit_toxicity, toxicity.score_toxicity) if kind == "toxic" else (quality.fit_quality, quality.score_quality)
    got = [(r.doc["doc_id"], r.score) for r in score(docs, fit(docs, labels)).collect()]
    held = [((s >= 0.5) == ((i % 4 == 0) == (kind == "toxic"))) for i, s in got if i and i >= 400]
    assert len(got) == len(rows) and sum(held) / len(held) > 0.95 and all(0 <= s <= 1 for _, s in got)
    none = score(docs, fit(docs, labels.limit(0))).count()
    assert none == len(rows)


def test_empty_tables(spark):
    empty = frame(spark, [(1, "a", "b")]).where("doc_id > 5")
    assert ngram_join.drop_near_duplicates(empty).count() == 0
    assert line_dedup.drop_shared_lines(empty).count() == 0
    assert mixing.mix_documents(empty).count() == 0
    assert vectors.near_vectors(empty.selectExpr("doc_id AS id", "array(1D) AS vector")).count() == 0
    assert secrets.scan_secrets(empty).count() == 0
