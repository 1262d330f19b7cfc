"""Each operator against a plain Python version on rows made for the test, odd rows included."""

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from livedeck.llm import bpe, language_id, license_scan, personal_data, queries, resampling, string_tiling, url_filter
from livedeck.llm.embedding_dups import near_duplicate_vectors
from livedeck.llm.ngram_join import near_duplicates
from livedeck.llm.quote_threads import build_conversations

SCHEMA = "doc_id long, text string, set_key string"  # the last clashes with a working column


def _components(ids, linked):
    """Smallest id reachable from each id."""
    names = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(names[a], names[b])
            changed |= names[a] != low or names[b] != low
            names[a] = names[b] = low
    return names


def _texts(n=120):
    """Made-up texts: families of near copies with a shared passage, exact copies, and odd ones."""
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    passage = draw.choices(vocabulary, k=30)
    families = [draw.choices(vocabulary, k=draw.choice([20, 60, 230])) + passage for _ in range(8)]
    texts = []
    for _ in range(n):
        words = list(draw.choice(families))
        for _ in range(draw.randint(0, 4)):
            words[draw.randrange(len(words))] = draw.choice(vocabulary)
        texts.append(" ".join(words))
    # Short texts and the same with one more word: the shorter set lies within the other.
    short = [" ".join(f"{name}{i}" for i in range(n)) for name, size in (("s", 8), ("t", 9)) for n in (size, size + 1)]
    return texts + texts[:5] + [None, "", " \t ", "one two", "ONE two", "one two three"] + short


@pytest.mark.parametrize(("n", "percent"), [(4, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(spark, n, percent):
    texts = _texts()
    found = near_duplicates(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA), n, percent).collect()
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    linked = [(a, b) for a, b in itertools.combinations(range(len(sets)), 2)
              if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    names = _components(range(len(sets)), linked)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(s), names[i]) for i, s in enumerate(sets)}


def test_few_short_documents_and_empty_ones(spark):
    texts = ["a b c d e f g h i", "a b c d e f g h i j", "", None]
    found = near_duplicates(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA), 4, 85).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(0, 0), (1, 0), (2, 2), (3, 3)]


def test_vector_links_equal_all_pairs(spark):
    draw = np.random.default_rng(1)
    centres = draw.standard_normal((6, 16))
    vectors = [(centres[i % 6] + 0.12 * draw.standard_normal(16)).tolist() for i in range(90)]
    rows = [(i, v, i % 6 // 3) for i, v in enumerate(vectors + vectors[:3])]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, vectors[0], None)]
    found = {r.vec_id: r for r in near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), 0.93).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows[:93]}
    linked = [(a, b) for a, b in itertools.combinations(unit, 2) if rows[a][2] == rows[b][2] and unit[a] @ unit[b] >= 0.93]
    names = _components(found, linked)
    counts = {i: sum(i in pair for pair in linked) for i in found}
    assert {i: (r.n_links, r.component_id, r.kept) for i, r in found.items()} == {
        i: (counts[i], names[i], names[i] == i) for i in found}


def test_reordered_passages_are_found_and_clean_texts_left(spark):
    item = [f"b{i}" for i in range(24)]
    documents = spark.createDataFrame([
        (1, " ".join([*item[12:], "between", *item[:12]]), ""), (2, " ".join(item[:10]), ""), (3, None, ""), (4, "", ""),
        (5, "x " * 50 + " ".join(item).upper(), ""), (5, "x " * 50 + " ".join(item).upper(), "")], SCHEMA)
    benchmark = spark.createDataFrame([(9, " ".join(item)), (8, "too short"), (7, None)], "item_id long, text string")
    found = string_tiling.contaminated(documents, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.coverage, r.n_tiles) for r in found) == [(1, 9, 1.0, 2), (5, 9, 1.0, 1)]
    assert string_tiling.contaminated(documents, benchmark.limit(0)).isEmpty()


def test_tokens_equal_the_tokenizers_library(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    library = pytest.importorskip("tokenizers")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    draw = random.Random(2)
    parts = ["a", "the", " ", " ", "\n", "\u00a0", "é", "12", "'s", "!", "<|endoftext|>", "日本"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 20))) for _ in range(500)] + [None, "a" * 5000]
    model = library.Tokenizer.from_file(os.path.join(folder, bpe.VOCABULARY))
    vocabulary = bpe.read_vocabulary(spark)
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select(
        "id", bpe.encode(F.col("text"), vocabulary).alias("tokens")).select(
        "id", "tokens", bpe.decode(F.col("tokens"), vocabulary).alias("decoded")).orderBy("id").collect()
    assert [r.tokens for r in rows] == [model.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [r.decoded for r in rows] == [t or "" for t in texts]


def test_languages_of_mixed_and_odd_texts(spark):
    english, german = "the cat and the dog of this house with them ", "der hund und die katze aus dem haus mit ihnen "
    model = language_id.train(spark.createDataFrame([(english * 5, "en"), (german * 5, "de"), (None, "fr")], "text string, lang string"))
    texts = [english, german, english * 3 + german * 2, None, "", "12 !?", "…"]
    found = [r.found for r in spark.createDataFrame(list(enumerate(texts)), "id int, text string").orderBy("id").select(
        language_id.identify(F.col("text"), model).alias("found")).collect()]
    assert [f.lang for f in found] == ["en", "de", "en", "und", "und", "und", "und"]
    assert [(s.lang, s.words) for s in found[2].spans] == [("en", 30), ("de", 20)]


def test_license_phrases_and_templates(spark):
    texts = ["Under the MIT License, or the mit-license.", "CC BY 4.0", None, "",
             "Permission is hereby granted, free of charge, to any one person obtaining a copy of this software"]
    rows = [(i, t, "") for i, t in enumerate(texts)] + [(1, texts[1], "")]
    found = sorted(license_scan.scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect(), key=lambda r: r.doc_id)
    assert [(r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in found] == [
        (0, 8, 2, 2, 6, "mit", "mit"), (1, 4, 1, 0, 0, "cc-by", "cc-by"), (1, 4, 1, 0, 0, "cc-by", "cc-by"),
        (2, 0, 0, None, None, "", ""), (3, 0, 0, None, None, "", ""), (4, 17, 0, None, None, "", "mit")]


def test_strewn_license_words_are_no_license(spark):
    words = "permission is hereby granted free of charge to any person obtaining a copy of this software".split()
    strewn = " ".join(f"{a} {b} x{i} y{i}" for i, (a, b) in enumerate(zip(words, words[1:], strict=False)))
    found = license_scan.scan_licenses(spark.createDataFrame([(1, strewn, ""), (2, " ".join(words), "")], SCHEMA)).collect()
    assert {r.doc_id: r.labels for r in found} == {1: "", 2: "mit"}


def test_places_of_phrases_equal_a_plain_search(spark):
    draw = random.Random(11)
    vocabulary = ["mit", "license", "apache", "cc", "by", "gnu", "general", "public", "x"]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randint(0, 400))) + draw.choice(["", " gnu general public license"]) for _ in range(60)]
    found = {r.doc_id: r for r in license_scan.scan_licenses(
        spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA)).collect()}
    for i, text in enumerate(texts):
        words, places, labels = text.split(), [], set()
        for phrase, label in license_scan.PHRASES.items():
            size = len(phrase.split())
            at = [j for j in range(len(words)) if words[j:j + size] == phrase.split()]
            places += at
            labels |= {label} if at else set()
        assert (found[i].n_base, found[i].first_word, found[i].last_word, found[i].base_labels) == (
            len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels)))


def test_a_whole_license_text_is_a_template(spark):
    # A license text made up for the test, with words that repeat as in prose.
    draw = random.Random(12)
    words = [draw.choice(["of", "the", "to", "any", f"w{draw.randrange(600)}"]) for _ in range(1000)]
    changed = [f"new{i}" if i % 60 == 7 else w for i, w in enumerate(words)]
    changed[400:400] = [f"added{i}" for i in range(12)]
    del changed[700:705]
    shuffled = draw.sample(words, len(words))
    texts = [" ".join(words), "before " * 300 + " ".join(changed), " ".join(words[:500]), " ".join(shuffled)]
    found = license_scan.scan_licenses(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA),
                                       templates={" ".join(words): "house"}).collect()
    assert {r.doc_id: r.labels for r in found} == {0: "house", 1: "house", 2: "", 3: ""}
    assert {r.doc_id: r.score for r in found}[0] == 1.0


def test_a_language_of_one_repeated_text_is_learnt(spark):
    german, english = "der hund und die katze aus dem haus mit ihnen", "the cat and the dog of this house with them"
    rows = spark.createDataFrame([(german, "de")], "text string, lang string").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(9000)))).drop("copy").union(
        spark.createDataFrame([(f"{english} {i}", "en") for i in range(50)]))
    model = language_id.train(rows)
    found = spark.createDataFrame([(0, german), (1, english), (2, "日本語の文")], "id int, text string").orderBy("id").select(
        language_id.identify(F.col("text"), model).alias("found")).collect()
    assert [r.found.lang for r in found[:2]] == ["de", "en"] and found[2].found.score == 0


def test_phone_numbers_without_a_plus_sign_are_learnt(spark):
    # Numbers and texts made up for the test; the counts are too short for card numbers.
    draw = random.Random(8)
    numbers = [f"1 ({draw.randint(200, 999)}) 555-{draw.randint(1000, 9999)}" for _ in range(400)]
    texts = [f"call me at +{n} today" for n in numbers[:300]] + [f"we sold {draw.randint(10 ** 9, 10 ** 11 - 1)} cards" for _ in range(300)]
    detector = personal_data.train_detector(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert sum(bool(detector.value.spans(f"call me at {n} today")) for n in numbers[300:]) >= 90
    assert sum(bool(detector.value.spans(f"we sold {draw.randint(10 ** 9, 10 ** 11 - 1)} cards")) for _ in range(100)) <= 10
    for rows in ([("plain words",), ("more of them",)], []):
        plain = personal_data.train_detector(spark.createDataFrame(rows, "text string"))
        assert [s.kind for s in plain.value.spans("a@b.org 123456789")] == [0]


def test_the_detector_learns_from_every_text(spark):
    # Credentials made up for the test: a few texts among very many others.
    draw = random.Random(5)
    rare = [f'token = "{draw.getrandbits(160):040x}"' for _ in range(60)] + [f"chapter_{i}_of_the_long_story" for i in range(60)]
    texts = spark.range(400_000).select(F.concat(F.lit("plain words "), "id").alias("text")).union(
        spark.createDataFrame([(t,) for t in rare], "text string"))
    found = personal_data.train_detector(texts).value
    assert [s.kind for s in found.spans(f'token = "{draw.getrandbits(160):040x}"')] == [5]


def test_strict_personal_data_equals_plain_patterns():
    draw = random.Random(3)
    for letters in ("ab1@.-+ ", "0123456789 -+.()", "a@b.c1é", "12.. "):
        for _ in range(3000):
            text = "".join(draw.choices(letters, k=draw.randint(0, 28)))
            emails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
            ips = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(p) < 256 for p in m[0].split("."))]
            spans = personal_data.strict_spans(text)
            assert [[(s.start, s.end) for s in spans if s.kind == kind] for kind in (0, 1)] == [emails, ips]


def test_personal_data_digests_count_each_kind(spark, tmp_path):
    # Made-up addresses and numbers; the card number is a well-known test value.
    texts = ["a@b.org, c@d.org", "at 10.0.0.1 é +33 1 23 45 67 89", "4111 1111 1111 1111", "", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in queries.personal_data_digests(spark, str(tmp_path)).collect()}
    assert [tuple(found[i][1:5]) for i in range(5)] == [(2, 0, 0, 0), (0, 1, 0, 1), (0, 0, 1, 0), (0, 0, 0, 0), (0, 0, 0, 0)]
    places = ["email:0:7,email:9:16", "ip:3:11,phone:14:31", "card:0:19", "", ""]
    assert [found[i].base_sha256 for i in range(5)] == [hashlib.sha256(p.encode()).hexdigest() for p in places]


def test_credentials_are_learnt_and_redacted(spark):
    # The credentials and addresses are made up for the test.
    draw = random.Random(4)
    texts = [f'call me token = "{draw.getrandbits(160):040x}" or x{i}@mail.example.com' for i in range(80)]
    texts += [f"chapter_{i}_of_the_long_story is plain" for i in range(80)]
    frame = spark.createDataFrame([(t,) for t in [*texts, None, ""]], "text string")
    detector = personal_data.train_detector(frame)
    cleaned = [r.text for r in frame.select(personal_data.redact(F.col("text"), detector).alias("text")).collect()]
    assert cleaned.count('call me token = "<SECRET>" or <EMAIL>') == 80
    assert set(texts[80:]) <= set(cleaned) and None in cleaned and "" in cleaned


def test_resampling_prefers_texts_like_the_examples(spark):
    draw = random.Random(6)
    rows = [(i, " ".join(draw.choices("good plain words of prose here".split() if i % 2 else "buy click $$$ now !!!".split(), k=40)), "")
            for i in range(200)] + [(500, None, ""), (501, "", "")]
    documents = spark.createDataFrame(rows, SCHEMA)
    kept = {r.doc_id for r in resampling.resample(documents, documents.where("doc_id % 2 = 1 AND doc_id < 60"), 0.4).where("kept").collect()}
    assert len(kept) == 81 and sum(i % 2 for i in kept) >= 80


def test_urls_get_the_longest_rule_that_fits(spark):
    urls = {"http://ORG/": ("org/", "allow"), "http://a.example.ORG/en/12?x": ("example.org/en/1", "block"),
            "http://xexample.org/es/": ("org/", "allow"), "http://a.org": (None, "allow"), "s://c.com/de/#": ("com/de/", "block"),
            "http://casino-win.example.net/": (None, "block"), None: (None, "allow"), "x": (None, "allow")}
    found = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")).collect()
    assert [(r.rule, r.verdict) for r in sorted(found, key=lambda r: r.page_id)] == list(urls.values())


def test_a_long_table_of_rules_equals_a_lookup(spark):
    # Hosts and paths made up for the test; every third host is listed, some with a path or both actions.
    draw = random.Random(9)
    rules = {(f"h{i}.example", draw.choice(["", "", "/a", "/a/b"])): draw.choice(["allow", "block"]) for i in range(0, 120_000, 3)}
    table = [(action, *place) for place, action in rules.items()] + [("allow", "H7.example", ""), ("block", "h7.example", "")]
    rules["h7.example", ""] = "block"
    urls = [f"http://{draw.choice(['', 'www.', 'a.b.'])}h{draw.choice([7, draw.randrange(120_000)])}.example{draw.choice(['', '/', '/a', '/a/b/c', '/b?/a'])}"
            for _ in range(3000)] + ["http://", "x", None, "http:////h7.example"]
    found = url_filter.judge_urls(
        spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"),
        spark.createDataFrame(table, "action string, host string, path string"), []).collect()
    for row in found:
        labels = row.host.split(".")
        fits = [(len(h + p), h + p, rules[h, p]) for n in range(len(labels)) for h in [".".join(labels[n:])]
                for p in ("", "/a", "/a/b") if row.path.startswith(p) and (h, p) in rules]
        assert (row.rule, row.verdict) == (max(fits)[1:] if fits else (None, "allow")), urls[row.page_id]
    assert len(found) == len(urls) and len({r.verdict for r in found if r.rule}) == 2


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id int, url string")
    none = spark.createDataFrame([], "action string, host string, path string")
    assert [r.verdict for r in url_filter.judge_urls(pages, none, []).collect()] == ["allow"]
    assert url_filter.judge_urls(pages.limit(0)).isEmpty()


def test_quotes_order_a_conversation(spark):
    # Messages made up for the test.
    rows = [(1, "box", "user", "How are you?"), (2, "box", "assistant", "> how are you\nFine."),
            (3, "box", "user", "> > How are you?\n> Fine.\nGood."), (4, "other", "user", "> Fine.\nWho?"),
            (5, None, None, None), (None, "box", "user", "lost")]
    found = {r.message_id: (r.conversation_id, r.depth, r.parent_id, r.text) for r in build_conversations(
        spark.createDataFrame(rows, "message_id long, folder string, role string, text string")).collect()}
    assert found == {1: (1, 0, None, "How are you?"), 2: (1, 1, 1, "Fine."), 3: (1, 2, 2, "Good."),
                     4: (4, 0, None, "Who?"), 5: (5, 0, None, ""), None: (None, 0, None, "lost")}


def _parents(spark, texts):
    rows = [(i, "box", "user", text) for i, text in enumerate(texts)]
    return {r.message_id: r.parent_id for r in build_conversations(
        spark.createDataFrame(rows, "message_id long, folder string, role string, text string")).collect()}


def test_repeated_replies_keep_their_own_place(spark):
    # Messages made up for the test.
    turns = ["Hi", "OK.", "next", "OK.", "bye"]
    quoted = ["\n".join([*(f"> > {t}" for t in turns[max(i - 2, 0):max(i - 1, 0)]), *(f"> {t}" for t in turns[max(i - 1, 0):i]), turns[i]])
              for i in range(len(turns))]
    assert _parents(spark, quoted * 60) == {i: i - 1 if i % 5 else None for i in range(300)}


def test_cut_quotes_find_the_message_that_agrees_most(spark):
    # Messages made up for the test; the signature is longer than what is quoted besides it.
    signature = "Sent from the long corridor of the northern office building"
    texts = [f"First.\n{signature}", f"Lunch?\nAt noon.\n{signature}", f"Other.\n{signature}", f"> Lunch?\n> {signature}\nYes."]
    assert _parents(spark, texts) == {0: None, 1: None, 2: None, 3: 1}
    many = [f"Other {i}.\n{signature}" for i in range(60)]
    assert _parents(spark, [*texts[:2], *many, texts[3]])[62] == 1


def test_cut_quotes_of_common_lines_find_the_one_message_that_has_them_all(spark):
    # Messages made up for the test: each line has over 60 writers, but only message 5 wrote both.
    texts = ["Kind regards", "Best wishes"] * 70
    texts[5] = "Kind regards\nSee below\nBest wishes"
    assert _parents(spark, [*texts, "> Kind regards\n> Best wishes\nThanks."])[140] == 5


@pytest.mark.parametrize("operator", [
    near_duplicates, license_scan.scan_licenses,
    lambda d: resampling.resample(d, d, 0.5), lambda d: string_tiling.contaminated(d, d.select(F.col("doc_id").alias("item_id"), "text"))])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).isEmpty()
