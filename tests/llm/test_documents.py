"""Document operators against plain computations on small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from fareflow.llm import language_id, license_scan, mixing, packing, simhash, substring_dedup, token_count
from fareflow.llm.license_texts import license_texts

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, n_tokens string, owner int"


def table(spark, texts, langs=None, sources=None):
    """Documents with made-up texts and two more columns whose names operators use themselves."""
    rows = [(number, text, langs[number] if langs else "en", sources[number] if sources else "a",
             None, "other", None) for number, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random words, copies, near copies, shared passages and odd ones."""
    rng = random.Random(5)
    words = [f"w{n}" for n in range(400)]
    made = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(60)]
    passage = " ".join(rng.choices(words, k=30))
    made += [text + "\n" + passage for text in made[:8]]
    made += [made[3], made[3], made[4] + " end", made[5].replace(" ", "\t\n "), passage + " " + passage]
    return made + [None, "", " \n", "a b", "Nton " * 300, "Nton " * 40, "x" * 3000, "é ü ß",
                   " ".join(rng.choices(words, k=20_000))]


def reachable(count, linked):
    """Smallest number reachable from each of 0..count-1."""
    neighbours = defaultdict(list)
    for a in range(count):
        for b in range(a):
            if linked(a, b):
                neighbours[a].append(b)
                neighbours[b].append(a)
    first = {}
    for start in range(count):
        waiting = [start]
        while waiting:
            node = waiting.pop()
            if node not in first:
                first[node] = start
                waiting += neighbours[node]
    return [first[n] for n in range(count)]


def test_near_duplicates_are_the_components_of_close_fingerprints(spark, texts):
    rows = simhash.near_duplicates(table(spark, texts)).orderBy("doc_id").collect()
    prints = [simhash.fingerprint(text) for text in texts]
    assert [row.fingerprint for row in rows] == [f"{value:016x}" for value in prints]
    expected = reachable(len(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert [row.component_id for row in rows] == expected
    assert len(set(expected)) < len(texts)


def test_a_large_cell_links_like_all_pairs(spark):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    prints = {centre}
    while len(prints) < 150:
        prints.add(rng.choice(sorted(prints)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    far = [value ^ 0xFFFF_FFFF for value in sorted(prints)[:50]]
    values = sorted(prints) + far
    signed = spark.createDataFrame([(value - (1 << 64) if value >> 63 else value,) for value in values],
                                   "print bigint")
    from fareflow.llm.components import connected_components
    found = connected_components(simhash.link_fingerprints(signed)).collect()
    groups = defaultdict(set)
    for row in found:
        groups[row.component].add(row.node % (1 << 64))
    first = reachable(len(values), lambda a, b: (values[a] ^ values[b]).bit_count() <= 4)
    expected = defaultdict(set)
    for value, root in zip(values, first):
        expected[root].add(value)
    assert sorted(map(sorted, groups.values())) == sorted(sorted(g) for g in expected.values() if len(g) > 1)


def test_substrings_of_earlier_documents_go(spark, texts):
    split = [(text or "").encode().split() for text in texts]
    seen = {}
    for number, words in enumerate(split):
        for place in range(len(words) - 12):
            seen.setdefault(tuple(words[place:place + 13]), number)
    rows = substring_dedup.repeat_summary(table(spark, texts)).orderBy("doc_id").collect()
    for number, (row, words) in enumerate(zip(rows, split)):
        kept = [True] * len(words)
        for place in range(len(words) - 12):
            if seen[tuple(words[place:place + 13])] < number:
                kept[place:place + 13] = [False] * 13
        left = b" ".join(word for word, stays in zip(words, kept) if stays)
        assert (row.n_words, row.n_removed, row.kept_sha256) == (
            len(words), kept.count(False), hashlib.sha256(left).hexdigest())
    whole = {row.doc_id: row for row in substring_dedup.without_repeats(table(spark, texts)).collect()}
    assert len(whole) == len(texts)
    assert all(whole[row.doc_id].text == texts[row.doc_id] for row in rows if not row.n_removed)


def test_token_counts_equal_the_tokenizer(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_count.VOCABULARY)
    library = Tokenizer.from_file(path)
    odd = ["<|endoftext|>a<|startoftext|>", "<|ENDOFTEXT|>", "it's IT'S we'll", "a\x1cb", "ΑΣ Σ", "é İ ﬁ",
           "¡¿…—%%%$$$", "日本語 한국어 ١٢٣", "🙂🙂 ​"]
    rows = token_count.count_tokens(table(spark, texts + odd), path).orderBy("doc_id").collect()
    for row, text in zip(rows, texts + odd):
        tokens = len(library.encode(text or "", add_special_tokens=False))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len((text or "").encode()), tokens, tokens > 2048)


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(2)
    syllables = {"aa": ["ka", "to", "mi"], "bb": ["sch", "erd", "ung"], "cc": ["oui", "eau", "tre"]}
    langs = [rng.choice(sorted(syllables)) for _ in range(200)]
    made = [" ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(30)) for lang in langs]
    made += [None, "123 --", "", "zzqq"]
    langs += ["aa", None, "aa", None]
    documents = table(spark, made, langs)
    known = language_id.learn_filter(documents.where(~language_id.held_out()))
    rows = language_id.identify_languages(documents, known).orderBy("doc_id").collect()
    assert [row.lang_pred for row in rows[:200]] == langs[:200]
    assert [row.lang_pred for row in rows[200:203]] == ["und"] * 3
    assert rows[203].lang_pred in syllables and all(0 <= row.score <= 1 for row in rows)
    assert rows[0].n_tokens == "other"


def test_every_labelled_language_is_learnt(spark):
    rng = random.Random(6)
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = {f"l{n:03}": ["".join(rng.choices(letters, k=6)) for _ in range(12)] for n in range(140)}
    langs = [lang for lang in words for _ in range(2)]
    documents = table(spark, [" ".join(rng.choices(words[lang], k=30)) for lang in langs], langs)
    rows = language_id.identify_languages(documents, language_id.learn_filter(documents)).collect()
    assert all(row.lang_pred == row.lang for row in rows) and len(rows) == 280


def test_bins_hold_no_conflicts_and_every_token(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_count.VOCABULARY)
    sources = [None if n % 7 == 0 else f"s{n % 3}" for n in range(len(texts))]
    rows = packing.pack_documents(table(spark, texts, sources=sources), path).collect()
    lengths = {row.doc_id: row.n_tokens for row in token_count.count_tokens(table(spark, texts), path).collect()}
    packed, bins = defaultdict(int), defaultdict(list)
    for row in rows:
        packed[row.doc_id] += row.n_tokens
        assert (row.bin_id is None) == (row.n_tokens == 0)
        if row.bin_id is not None:
            bins[row.bin_id].append(row)
    assert packed == lengths
    for held in bins.values():
        named = [sources[row.doc_id] for row in held if sources[row.doc_id]]
        assert sum(row.n_tokens for row in held) <= 2048 and len(named) == len(set(named))
        assert len({texts[row.doc_id] for row in held}) == len(held)


def test_rates_meet_the_targets(spark):
    rng = random.Random(3)
    made, labels = [], []
    for number in range(300):
        domain = number % 3
        mark = ["fine", "meh", "insult"][domain]
        made.append(" ".join([mark] + rng.choices(["a", "b", "c", "d"], k=20)))
        if number < 200:
            labels.append((number, int(domain == 0), int(domain == 2)))
    labels = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    rows = mixing.mix(table(spark, made + [None]), labels, {"good": 0.6, "poor": 0.4, "toxic": 0.0}).collect()
    assert len(rows) == 301 and min(row.rate for row in rows) >= 0
    words = sum(row.n_words for row in rows)
    shares = [sum(row.rate * row.n_words * row.posterior[n] for row in rows) / words for n in range(3)]
    assert shares == pytest.approx([0.6, 0.4, 0.0], abs=0.03)
    assert max(row.rate for row in rows if row.doc_id < 300 and row.doc_id % 3 == 2) < 0.2


def test_a_rare_domain_is_fitted_like_a_common_one(spark):
    rng = random.Random(4)
    rows = [(number, 100, [share, 1 - share, 0.0]) for number, share in enumerate(rng.random() for _ in range(5000))]
    documents = spark.createDataFrame(rows + [(5000, 100, [0.01, 0.01, 0.98])],
                                      "doc_id bigint, n_words bigint, posterior array<double>")
    for targets in ([None, None, 0.0], [0.6, 0.4, 0.0]):
        rates = {row.doc_id: row.rate for row in mixing.fit_rates(documents, targets).collect()}
        assert rates.pop(5000) < 0.05
        assert sum(rates.values()) / 5000 == pytest.approx(1.0, abs=0.01)


def test_licences_match_whatever_their_case_layout_and_owner(spark):
    known = license_texts()
    mit = known["MIT"].replace("<year> <copyright holders>", "2021 Some Owner")
    documents = table(spark, [mit.upper(), mit.replace(" ", "\n"), mit + " more", None, "", known["ISC"]])
    rows = license_scan.scan_licenses(
        documents, spark.createDataFrame(list(known.items()), "license string, text string"))
    found = {row.doc_id: row.license for row in rows.collect()}
    assert found[0] == "MIT" and found[5] == "ISC"
    assert found[2] is found[3] is found[4] is None


def test_licence_notices_inside_documents_are_found(spark):
    known = license_texts()
    mit, apache = known["MIT-line"].strip(), known["Apache-2.0-line"].strip()
    texts = [f"Some prose.\n{mit}", f"{apache.upper()}\r\n\nSome prose.\n\n  # {mit.replace(' the ', chr(10) + 'the ')}\n",
             f"Some prose. {mit}", "Some prose.", None, known["GPL-3.0"].replace("\n", "\r\n"), known["Apache-2.0"]]
    rows = license_scan.scan_licenses(
        table(spark, texts), spark.createDataFrame(list(known.items()), "license string, text string"))
    found = {row.doc_id: (row.license, row.notices) for row in rows.collect()}
    assert found[0] == ("MIT-line", ["MIT-line"])
    assert found[1] == ("Apache-2.0-line", ["Apache-2.0-line", "MIT-line"])
    assert found[2] == found[3] == found[4] == (None, [])
    assert found[5][0] == "GPL-3.0" and found[6][0] == "Apache-2.0"


def test_every_line_and_paragraph_is_looked_up(spark):
    def canonical(text):
        return " ".join("".join(c if c.isalnum() else " " for c in text.lower()).split())

    rng = random.Random(3)
    lines = ["", "Prose, plain.", "Use it FREELY!", "use it freely", "No warranty", "as is"]
    known = {"b": "use it freely", "a": "Use it freely.", "c": "no warranty\nas is", "d": "...", "e": "as is"}
    texts = [None, "", "No warranty as is"] + ["\n".join(rng.choices(lines, k=rng.randint(1, 9))) for _ in range(60)]
    names = {}
    for name in sorted(known, reverse=True):
        names[canonical(known[name])] = name
    names.pop("")
    expected = []
    for number, text in enumerate(texts):
        split = (text or "").split("\n")
        paragraphs = "\n".join(split).split("\n\n")
        notices = list(dict.fromkeys(names[part] for part in map(canonical, split + paragraphs) if part in names))
        whole = names.get(canonical(text or ""))
        expected += [(number, whole or (notices[0] if notices else None), notices)] * (1 + number % 2)
    documents = table(spark, texts)
    documents = documents.union(documents.where("doc_id % 2 = 1"))
    found = license_scan.scan_licenses(documents, spark.createDataFrame(list(known.items()), "license string, text string"))
    assert sorted((row.doc_id, row.license, row.notices) for row in found.collect()) == expected
    assert license_scan.scan_licenses(table(spark, []), spark.createDataFrame([("a", "b")], "license string, text string")
                                      ).collect() == []


def test_empty_tables_give_empty_results(spark):
    documents = table(spark, [])
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_count.VOCABULARY)
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    known = language_id.learn_filter(documents)
    for result in (simhash.near_duplicates(documents), substring_dedup.repeat_summary(documents),
                   substring_dedup.without_repeats(documents), token_count.count_tokens(documents, path),
                   packing.pack_documents(documents, path), mixing.mix(documents, labels),
                   language_id.identify_languages(documents, known)):
        assert result.collect() == []
