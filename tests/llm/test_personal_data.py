"""Personal data: the standard forms against plain regular expressions, the tagger on lines it hasn't seen.

All names, addresses and numbers are made up for the tests.
"""

import hashlib
import random
import re

from shelfmap.llm.personal_data import KINDS, ShapeTagger, _passes_luhn, pattern_spans, personal_data

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def passes(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        total = sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain_spans(text):
    return sorted((m.start(), KINDS.index(kind), m.end()) for kind, pattern in PATTERNS.items()
                  for m in re.finditer(pattern, text) if passes(kind, m[0]))


def card(rng):
    digits = "".join(rng.choice("123456789") for _ in range(15))
    return next(digits + last for last in "0123456789" if _passes_luhn(digits + last))


def test_standard_forms_equal_plain_matches():
    rng = random.Random(2)
    pieces = ["@", ".", "-", " ", "+", "(", ")", "a", "b.c", "é", "1", "23", "255", "256", "007", "4111111111111111", "4012 8888-8888 1881",
              "x@y.z", "10.0.0.1", "+1 (808) 555-0166", "\n", "%", ",", "٣"]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 14)))
        assert pattern_spans(text) == plain_spans(text), text


def test_long_runs_take_little_time():
    for text in ("a" * 10**6, "1" * 10**6, "@" * 10**6, "a@" * 10**6, "+1" * 10**6, "1 " * 10**6):
        assert pattern_spans(text) == []
    assert len(pattern_spans("1." * 10**6)) == 250_000


def test_tagger_finds_other_forms_in_unseen_lines():
    rng = random.Random(5)
    digits = lambda n: "".join(rng.choice("23456789") for _ in range(n))
    right = wrong = missed = 0
    tagger = ShapeTagger()
    for _ in range(600):
        area, number = digits(3), f"555-{digits(4)}"
        text, hidden = rng.choice([
            (f"leave word at ({area}) {number} please", f"({area}) {number}"),
            (f"we moved, dial {area}-{number}. Thanks", f"{area}-{number}"),
            (f"both {card(rng)} {card(rng)} fail", None),
            (f"Sold {digits(2)} of {digits(3)} lots in {digits(1)}.{digits(2)} hours", ""),
            (f"Section {digits(1)}.{digits(1)} was built in 19{digits(2)}, page {digits(3)}", ""),
            (f"item {digits(16)[:-1]}x and {digits(6)} more, {digits(2)}% off", ""),
        ])
        words = text.split()
        chains, runs = [], []
        for word in words + [""]:
            if re.search("[0-9@]", word):
                runs.append(word)
            elif runs:
                chains.append(runs)
                runs = []
        found = [word for chain, labels in zip(chains, tagger.decode(chains)) for word, label in zip(chain, labels) if label]
        expected = [w for w in words if re.fullmatch("[0-9]{16}", w)] if hidden is None else [w for w in words if hidden and w.strip(".") in hidden.split()]
        right += sum(w in expected for w in found)
        wrong += sum(w not in expected for w in found)
        missed += sum(w not in found for w in expected)
    assert right / (right + wrong) > 0.98
    assert right / (right + missed) > 0.95


def test_rows_and_odd_texts(spark):
    one, two = card(random.Random(1)), card(random.Random(2))
    texts = {
        1: "Write to jo@example.org or +1 (808) 555-0166.", 2: f"Cards {one} {two} were used", 3: "é call (020) 555-0143 now", 4: None, 5: "",
        6: "no data at all\n" * 1000, 7: f"wrong card {one[:-1]}{(int(one[-1]) + 1) % 10} here", 8: "1 " * 30_000,
    }
    rows = [(i, text, 0, "x", None) for i, text in texts.items()] + [(None, texts[1], 0, None, "y"), (1, texts[1], 1, "z", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_email long, spans string, kind string").repartition(3)
    found = {}
    for row in personal_data(docs).collect():
        base = plain_spans(texts[row["doc_id"] or 1] or "")
        listed = ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in base)
        assert row["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in KINDS] == [sum(b[1] == i for b in base) for i in range(4)]
        assert not listed or set(listed.split(",")) <= set(row["spans"].split(","))
        found.setdefault(row["doc_id"], []).append(row["spans"])
    assert len(found[1]) == 2 and found[1][0] == found[1][1] == found[None][0] == "email:9:23,phone:27:44"
    assert found[2] == ["card:6:22,card:23:39"]  # one match of 32 digits for the pattern
    assert found[3] == ["phone:7:21"]
    assert all(found[i] == [""] for i in (4, 5, 6, 7, 8))


def test_empty_table(spark):
    assert personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_own_labelled_lines():
    tagger = ShapeTagger("Call {phone:555-0134} now\nRoom 12 and 14")
    assert [list(labels) for labels in tagger.decode([["555-0199"], ["12"]])] == [[5], [0]]
