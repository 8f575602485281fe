"""Toxicity, periodic runs and spelling variants against plain computations on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from fareflow.llm import repetitions, spelling, toxicity

SCHEMA = "doc_id bigint, text string, runs string, score string, word string, n int, other int, toxic int"
ODD = [None, "", " \n\t", "a", "1 2 3", "x" * 5000, "é ü ß", "日本語 " * 30]


def table(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(number, text, "r", "s", "w", 1, 2, 3) for number, text in enumerate(texts)], SCHEMA)


def plain_runs(words):
    """Every maximal run by trying all periods at all places."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        place = period
        while place < len(words):
            end = place
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            start, length = place - period, end - place + period
            stretch = words[start:end]
            if length >= max(24, 3 * period) and not any(
                    stretch[shorter:] == stretch[:-shorter] for shorter in range(1, period)):
                found.append((start, length, period))
            place = max(end, place + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_a_search_of_all_periods(spark):
    rng = random.Random(8)
    texts = list(ODD)
    for _ in range(150):
        letters = "abcdefghijkl"[:rng.randint(1, 12)]
        words = []
        while len(words) < 150:
            unit = rng.choices(letters, k=rng.choice([1, 2, 3, 5, 8, 9, 16, 17, 18, 33, 40]))
            words += (unit * 9)[:rng.randint(1, min(9 * len(unit), 140))]
        texts.append(" ".join(words))
    texts += [texts[-1], "fizz buzz " * 30_000, " ".join(f"{n % 900}" for n in range(5000))]
    rows = repetitions.find_repetitions(table(spark, texts)).orderBy("doc_id").collect()
    assert len(rows) == len(texts) and rows[0].score == "s"
    for row, text in list(zip(rows, texts))[:-2]:
        words = (text or "").split()
        runs = plain_runs(words)
        repeated = {place for start, length, period in runs for place in range(start + period, start + length)}
        assert list(map(tuple, row.runs)) == runs
        assert row.collapsed == " ".join(word for place, word in enumerate(words) if place not in repeated)
    assert [list(map(tuple, row.runs)) for row in rows[-2:]] == [[(0, 60_000, 2)], [(0, 5000, 900)]]
    assert any(len(row.runs) > 2 for row in rows)


def test_the_run_with_most_periods_is_reported(spark):
    texts = ["a " * 24 + "x y " * 30, "x y " * 12 + "a b " * 12, "b c d " * 3, None]
    rows = repetitions.repetition_summary(table(spark, texts)).orderBy("doc_id").collect()
    assert [(row.n_runs, row.start, row.length, row.period, row.exponent_milli) for row in rows] == [
        (2, 24, 60, 2, 30000), (2, 0, 24, 2, 12000), (0,) + (None,) * 4, (0,) + (None,) * 4]
    assert repetitions.repetition_summary(table(spark, [])).collect() == []


def edits(word, letters):
    """All strings one inserted, deleted or replaced letter away."""
    for place in range(len(word) + 1):
        yield word[:place] + word[place + 1:]
        for letter in letters:
            yield word[:place] + letter + word[place:]
            yield word[:place] + letter + word[place + 1:]


def test_spelling_variants_equal_a_search_of_all_edits(spark):
    rng = random.Random(9)
    letters = "abcé"
    common = ["".join(rng.choices(letters, k=rng.randint(6, 13))) for _ in range(60)] + ["aaaaaaa", "aaaaaaaa"]
    words = [word for word in common for _ in range(rng.choice([1, 3, 30, 300]))]
    words += [rng.choice(list(edits(word, letters))) for word in common for _ in range(25)]
    words += ["éécéécé"] * 2 + ["éécéécéé"] * 40 + ["éécéécééc"] * 900
    texts = [rng.choice([" ", "-", "3", "—"]).join(words[first:first + 90]) for first in range(0, len(words), 90)]
    texts += [texts[0].replace("a", "A"), *ODD]
    counts = Counter(re.sub("[A-Z]", lambda letter: letter[0].lower(), word)
                     for text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {word: n for word, n in counts.items() if n >= 2 and len(word) >= 7}
    near = {word: {other for other in edits(word, letters) if other in counts and other != word} for word in counts}
    forms = {word: min(others, key=lambda other: (-counts[other], other)) for word, others in near.items() if others}
    forms = {word: form for word, form in forms.items() if counts[form] >= 10 * counts[word]}

    def root(word):
        return root(forms[word]) if word in forms else word

    expected = {(word, n, len(near[word]), forms.get(word), counts.get(forms.get(word)), root(word))
                for word, n in counts.items()}
    rows = spelling.spelling_variants(table(spark, texts)).select(
        "word", "n", "n_near", "form", "form_n", "root").collect()
    assert len(rows) == len(expected) and set(map(tuple, rows)) == expected and forms
    assert any(form in forms for form in forms.values())
    assert spelling.spelling_variants(table(spark, [])).collect() == []


def labelled_texts(count):
    """Made-up prose; one text in four holds a few of the made-up insults, in any case."""
    rng = random.Random(10)
    syllables = ["ka", "to", "mi", "re", "su", "lan", "dor", "ves"]
    texts = [["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(rng.randint(20, 150))]
             for _ in range(count)]
    for words in texts[::4]:
        for _ in range(4):
            words[rng.randrange(len(words))] = rng.choice(["grobnik", "Fleezer,", "SNURGLE!!", "wampot"])
    return [" ".join(words) for words in texts]


def test_toxic_texts_are_told_from_ordinary_ones(spark):
    texts = labelled_texts(1200)
    labels = spark.createDataFrame(
        [(number, int(number % 4 == 0)) for number in range(800)] + [(900, None), (5000, 1)], "doc_id bigint, toxic int")
    model = toxicity.learn_toxicity(table(spark, texts), labels)
    rows = toxicity.score_toxicity(table(spark, texts + ODD + [texts[0] * 200]), model).orderBy("doc_id").collect()
    assert len(rows) == 1209 and all(0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows)
    assert rows[0].word == "w" and rows[0].toxic == 3
    right = [row.predicted == (row.doc_id % 4 == 0) for row in rows[800:1200]]
    assert sum(right) >= 0.95 * len(right)
    assert not any(row.predicted for row in rows[1200:1208])


def test_without_both_labels_nothing_is_toxic(spark):
    texts = labelled_texts(30)
    for labels in ([], [(number, 0) for number in range(30)], [(0, 1), (1, 0)]):
        model = toxicity.learn_toxicity(table(spark, texts), spark.createDataFrame(labels, "doc_id bigint, toxic int"))
        rows = toxicity.score_toxicity(table(spark, texts), model).collect()
        assert len(rows) == 30 and {row.score for row in rows} == {0.0}
    assert toxicity.score_toxicity(table(spark, []), model).collect() == []
