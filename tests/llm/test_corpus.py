"""Corpus operators against brute force, exact round trips or held-out accuracy, on small made-up texts."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfmap.llm import byte_pairs, language, licences, mixing, quality_rules, repeated_passages, segments, token_blocks
from shelfmap.llm.components import connected_components
from shelfmap.llm.exact_duplicates import EXACT_DUPLICATE_GROUPS_SQL, exact_duplicate_groups, exact_duplicates
from shelfmap.llm.near_duplicates import near_duplicates
from tests.oracle import assert_same

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Columns named like the operators' own ones must not disturb them.
SCHEMA = "doc_id long, text string, source string, id string, key string, size string, text_sha256 string"


def made_up_texts():
    """Texts with copies, near copies, shared passages and odd rows, all invented for the tests."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choice("abcdeéßñ") for _ in range(rng.randint(1, 8))) for _ in range(400)]
    sentence = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    texts = [sentence(rng.randint(5, 200)) for _ in range(40)]
    base, passage = sentence(120), sentence(90)
    for _ in range(25):
        words = base.split()
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append(" ".join(words))
    texts += [f"{sentence(30)}\n{passage}\n{sentence(20)}" for _ in range(6)]
    texts += [texts[0]] * 5 + [base.upper()] * 2
    texts += [None, "", " \n\t ", "one", "one", "two words", "  three  spaces   here ", "a\x0bb\x0cc", "line\n\nline\nline\r\n", "😀 " * 30, "=" * 900,
              "<|endoftext|> it's 42%", sentence(60) * 2, " em space\x85", sentence(30_000)]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * i, text, [None, "b", "a", "a", "a"][i % 5], "x", None, "y", "") for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.select("doc_id", "text").collect()}


def by_id(df, *columns):
    return {r[0]: r[1] if len(columns) == 1 else tuple(r)[1:] for r in df.select("doc_id", *columns).collect()}


def components_of(nodes, links):
    parent = {n: n for n in nodes}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {n: root(n) for n in nodes}


def test_connected_components_match_union_find(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 140)] + [(rng.randrange(100), rng.randrange(100)) for _ in range(60)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    expected = components_of({x for a, b in links if a != b for x in (a, b)}, [x for x in links if x[0] != x[1]])
    assert got == expected
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("words, pct", [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(docs, texts, words, pct):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = {}
    for i, text in texts.items():
        w = WORD.findall(text.translate(lower))
        sets[i] = {tuple(w[k: k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= pct * len(sets[a] | sets[b])]
    root = components_of(sets, links)
    got = by_id(near_duplicates(docs, words=words, threshold_pct=pct), "n_shingles", "component_id", "kept")
    assert got == {i: (len(sets[i]), root[i], root[i] == i) for i in sets}
    assert len(links) > 30


def test_exact_duplicates_compare_texts_not_digests(docs, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[text].append(i)
    expected = {i: (max(groups[t]), len(groups[t]), i == max(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in texts.items()}
    for digest in (F.xxhash64, F.length):  # a length is a digest that different texts share
        got = exact_duplicates(docs, salts=3, digest=digest)
        assert by_id(got, "keep_id", "group_size", "kept", "text_sha256") == expected


def test_exact_duplicates_match_reference_sql(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    assert_same(exact_duplicate_groups(spark, tables), tables, EXACT_DUPLICATE_GROUPS_SQL)


@pytest.mark.parametrize("keep_first, hot_runs", [(False, 10_000), (True, 10_000), (False, 2), (True, 2)])
def test_repeats_match_every_window(docs, texts, keep_first, hot_runs):
    length = 64
    starts = defaultdict(list)
    for i, text in sorted(texts.items()):
        data = text.encode()
        for k in range(len(data) - length + 1):
            starts[data[k: k + length]].append((i, k))
    covered = defaultdict(set)
    for places in starts.values():
        for i, k in places[1:] if keep_first else places if len(places) > 1 else []:
            covered[i].update(range(k, k + length))
    got = by_id(repeated_passages.remove_repeats(docs, length=length, keep_first=keep_first, hot_runs=hot_runs), "n_removed", "kept_bytes")
    for i, text in texts.items():
        data = text.encode()
        assert got[i] == (len(covered[i]), bytes(c for k, c in enumerate(data) if k not in covered[i])), i
    assert sum(map(len, covered.values())) > 5000


def test_byte_pairs_round_trip_as_the_library(docs, texts):
    import tiktoken

    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE))
    coding = tiktoken.Encoding("whole", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = by_id(byte_pairs.decode_ids(byte_pairs.encode_texts(docs, ranks), ranks), "ids", "decoded")
    assert got == {i: (coding.encode_ordinary(text), text.encode()) for i, text in texts.items()}


def test_undisputed_pairs_are_joined_before_the_merges(texts):
    import tiktoken

    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE))
    coding = tiktoken.Encoding("whole", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})
    words = sorted({w for text in texts.values() for w in text.split()})[:3000] + ["a", "aaaa", "ab" * 9]
    ids, sizes = byte_pairs.PairTables(ranks).joined([w.encode() for w in words])
    assert len(ids) == sum(sizes) < 0.75 * sum(len(w.encode()) for w in words)
    for word, start in zip(words, np.split(ids, np.cumsum(sizes)[:-1])):
        parts = [coding.decode_single_token_bytes(int(i)) for i in start]
        assert b"".join(parts) == word.encode()
        while best := min(((ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks), default=None):
            parts[best[1]: best[1] + 2] = [parts[best[1]] + parts[best[1] + 1]]
        assert [ranks[p] for p in parts] == coding.encode_ordinary(word), word


def test_words_of_any_length_are_merged_alike(spark):
    import tiktoken

    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE))
    coding = tiktoken.Encoding("whole", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    long = byte_pairs.LONG_WORD
    texts = {i: t for i, t in enumerate(["x" * (long - 1), "ab" * long, "-" * 9000, "é" * long, "aaaa aaaaa  aaaaaa", "banana" * 20, " \u3000\x85 z", "字" * 50])}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert by_id(byte_pairs.encode_texts(rows, ranks), "ids") == {i: coding.encode_ordinary(t) for i, t in texts.items()}


def test_every_licence_match_has_a_telling_word():
    pairs = [["a bb", "bb ccc", "ccc d", "d e", "e f"], ["licensed freely"]]
    telling = set(licences.telling_words(pairs, 85))
    for template in pairs:
        for size in range(1, len(template) + 1):
            for kept in combinations(template, size):
                if 200 * size >= 85 * (size + len(template)):  # the best Dice that these pairs allow
                    assert telling & {w for p in kept for w in p.split(" ")}


def test_packed_ids_come_back():
    rng = np.random.default_rng(0)
    for bits in (1, 7, 16, 17, 32):
        ids = rng.integers(0, 2**bits, 1001).astype(np.uint32)
        data = token_blocks.packed(ids, bits)
        assert len(data) == -(-1001 * bits // 8)
        for a, b in ((0, 1001), (13, 14), (500, 777), (5, 5)):
            assert (token_blocks.unpacked(data, bits, a, b) == ids[a:b]).all()


def test_segments_are_encoded_once_for_all_texts():
    asked = []
    table = segments.SegmentTable(lambda parts: asked.extend(parts) or [list(part.encode()) for part in parts])
    spaces = ["a\u3000 b\u2003\tc", "\x85 \xa0 x\u1680 y", None, "", " 字 é\u202f\n", "one two two", "two one"]
    for _ in range(2):
        for row, end, ids, counts in segments.encoded_slices(table, pa.array(spaces)):
            assert [bytes(x.tolist()).decode() for x in np.split(ids, np.cumsum(counts)[:-1])] == [text or "" for text in spaces[row:end]]
    # No segment starts within a run of white space, whichever characters it has.
    assert sorted(asked) == sorted({"a\u3000 b\u2003\tc", "\x85 \xa0 x\u1680 y", " 字", " é\u202f\n", "one", " two", "two", " one"})


def test_next_tasks_find_the_segments_of_earlier_ones():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_blocks.TOKENIZER_FILE), encoding="utf-8") as file:
        tokenizer = file.read()
    assert token_blocks.segment_table(tokenizer)[0] is token_blocks.segment_table("".join(list(tokenizer)))[0]


def test_token_store_reads_back_by_document_and_position(spark, docs, texts, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_blocks.TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        token_blocks.write_tokens(docs, str(tmp_path / "store"), file.read())
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    expected, everything = {}, []
    for i, text in sorted(texts.items()):
        ids = [*whole.encode(text, add_special_tokens=False).ids, 2]
        expected[i] = (len(everything), len(ids), ids)
        everything += ids
    assert by_id(token_blocks.read_tokens(spark, str(tmp_path / "store")), "start", "n_tokens", "ids") == expected
    digests = by_id(token_blocks.read_tokens(spark, str(tmp_path / "store"), digest=True), "ids_crc32")
    assert digests == {i: zlib.crc32(np.array(x[2], "<u4").tobytes()) for i, x in expected.items()}
    assert token_blocks.read_span(spark, str(tmp_path / "store"), 700, 2100).tolist() == everything[700:2100]


def test_mix_meets_its_targets(docs, texts):
    sources = by_id(docs, "source")
    got = by_id(mixing.mix_sources(docs, weights=(1, 2, 3)), "size", "source_size", "target", "taken", "copies")
    sizes = {i: len(WORD.findall(text)) for i, text in texts.items()}
    total = Counter()
    for i, n in sizes.items():
        total[sources[i]] += n
    taken, targets = Counter(), {}
    for i, (size, source_size, target, words, copies) in got.items():
        assert (size, source_size, words) == (sizes[i], total[sources[i]], copies * sizes[i]) and 0 <= copies <= 3
        taken[sources[i]] += words
        targets[sources[i]] = target
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    for source, target in targets.items():
        assert target <= 3 * total[source] + 1e-6
        others = [n for i, n in sizes.items() if sources[i] == source and n]
        assert abs(taken[source] - target) <= max(others)  # rounding can't do better than a document
    assert got == by_id(mixing.mix_sources(docs.repartition(2)), "size", "source_size", "target", "taken", "copies")


def test_quality_measures_match_plain_counts(docs, texts):
    got = by_id(quality_rules.quality_rules(docs), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    for i, text in texts.items():
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = Counter(tuple(words[k: k + 8]) for k in range(len(words) - 7))
        repeated = {j for k in range(len(words) - 7) if windows[tuple(words[k: k + 8])] > 1 for j in range(k, k + 8)}
        assert got[i] == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated),
                          len(words) < 20 or 100 * len(repeated) > 30 * len(words)), i


def test_documents_of_boilerplate_are_rejected(spark):
    own = [" ".join(f"w{i}x{k}" for k in range(40)).translate(str.maketrans("0123456789", "abcdefghij")) for i in range(30)]
    banner = "Accept all cookies to go on reading this page " * 3
    rows = [(i, f"{text}\n{banner}" if i < 20 else text, "h") for i, text in enumerate(own)] + [(99, f"{banner}\n" + own[0][:60], "h"), (100, f"{banner}\nmore", "other")]
    got = by_id(quality_rules.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_repeat_pct=100), "kept")
    assert got == {i: i != 99 for i, _, _ in rows}


def test_boilerplate_lines_are_removed(spark):
    # Invented pages of one host that share a banner.
    own = [" ".join(f"{chr(97 + i)}{chr(97 + k)}" for k in range(25)) for i in range(20)]
    rows = [(i, f"{text}\nAccept all cookies\n\nEnd of {text}", "h", "en", 0) for i, text in enumerate(own)]
    pages = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars int")
    left = {i: f"{text}\n\nEnd of {text}" for i, text in enumerate(own)}
    assert by_id(quality_rules.quality_rules(pages, max_repeat_pct=100), "text") == left
    rows = [(i, f"{text}\nAccept all cookies", "h", "en", 0) for i, text in enumerate(own)]
    passed_on = corpus_pipeline.good_documents(spark, spark.createDataFrame(rows, pages.schema), "")
    assert passed_on.columns == pages.columns and by_id(passed_on, "text", "n_chars") == {i: (text, len(text)) for i, text in enumerate(own)}


def test_rows_of_numbers_are_no_boilerplate(spark):
    tables = ["\n".join(["-----"] + [" ".join(str(1000 * i + 30 * k + n) for n in range(6)) for k in range(8)]) for i in range(30)]
    rows = spark.createDataFrame([(i, text, "h") for i, text in enumerate(tables)], "doc_id long, text string, source string")
    assert by_id(quality_rules.quality_rules(rows), "text", "kept") == {i: (text, True) for i, text in enumerate(tables)}


def test_boilerplate_of_a_large_host(spark):
    own = [" ".join(f"{i}x{k}" for k in range(25)) for i in range(900)]
    rows = [(i, f"{text}\nAll rights reserved" if i < 25 else text, "large" if i < 300 else f"h{i % 40}") for i, text in enumerate(own)]
    got = by_id(quality_rules.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")), "text")
    assert got == dict(enumerate(own))


def test_licence_notices(spark):
    rows = [(1, "Some text.\nReleased under the MIT License.\nMore."), (2, "licensed under cc by-nc 4.0"), (3, "The licence of the old bridge was lost."),
            (4, None), (5, ""), (6, "Licensed under the Apache License, Version 2.0. " + "Other words follow here. " * 30)]
    got = by_id(licences.licence_notices(spark.createDataFrame(rows, "doc_id long, text string")), "licence")
    assert got == {1: "MIT", 2: "CC-BY-NC-4.0", 6: "Apache-2.0"}


def test_licence_notices_beside_other_sentences(spark):
    header = dict((licence, text) for licence, text in licences.LICENCE_TEMPLATES if "compliance" in text)["Apache-2.0"]
    rows = [(1, "Copyright 2021 Jane Doe. Licensed under the Apache License, Version 2.0."), (2, "All are welcome. Licensed under CC BY 4.0. Enjoy!"),
            (3, f"{'Some words come first. ' * 20}{header}. {'And others follow. ' * 20}")]
    got = by_id(licences.licence_notices(spark.createDataFrame(rows, "doc_id long, text string")), "licence")
    assert got == {1: "Apache-2.0", 2: "CC-BY-4.0", 3: "Apache-2.0"}


def test_licences_with_similar_texts_are_told_apart(spark):
    header = ("This program is free software{} you can redistribute it and/or modify it under the terms of the GNU {} as published by "
              "the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    conditions = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:\n"
    third = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
             "from this software without specific prior written permission.")
    texts = {"GPL-2.0": header.format(";", "General Public License", 2), "GPL-3.0": header.format(":", "General Public License", 3),
             "AGPL-3.0": header.format(":", "Affero General Public License", 3), "BSD-2-Clause": conditions, "BSD-3-Clause": conditions + third,
             "Unlicense": "This is free and unencumbered software released into the public domain."}
    rows = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    assert sorted(map(tuple, licences.licence_notices(rows).select("doc_id", "licence").collect())) == list(enumerate(texts))


def test_languages_of_held_out_texts(spark, data_root):
    labelled = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).where("length(text) > 200")
    known, weights = language.fit_letter_triples(labelled.where("doc_id % 2 = 0"))
    pages = labelled.where("doc_id % 2 = 1").selectExpr("doc_id page_id", "cast(null as string) url", "concat('<p>', text, '</p>') html", "lang")
    got = language.page_languages(pages, known, weights).join(pages.select("page_id", "lang"), "page_id")
    assert got.where("language = lang").count() >= 0.97 * got.count()


def test_other_evidence_decides_pages_without_text(spark):
    weights = np.log(np.random.default_rng(0).dirichlet(np.ones(language.BUCKETS), 2))
    pages = spark.createDataFrame([(1, "http://a.b.de/x", '<html lang="de"></html>'), (2, None, None), (3, "", "")], "page_id long, url string, html string")
    got = {r["page_id"]: r for r in language.page_languages(pages, ["de", "en"], weights).collect()}
    assert set(got) == {1, 2, 3} and got[1]["declared"] == "de" and got[1]["host"] == "a.b.de" and got[2]["host"] is None


def test_pipeline_keeps_the_rows_of_an_id_together(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(None, text, "a", "en", 0), (5, text, "a", "en", 0), (5, text, "a", "en", 0), (7, text + " end", "a", "en", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars int")
    good = corpus_pipeline.good_documents(spark, docs, "").cache()
    assert Counter(r["doc_id"] for r in good.collect()) == {5: 2, 7: 1}
    assert Counter(r["doc_id"] for r in corpus_pipeline.different_documents(spark, good, "").collect()) == {5: 2, 7: 1}
    copies = {r["doc_id"]: r["copies"] for r in mixing.mix_sources(good).orderBy("copies").collect()}
    assert Counter(r["doc_id"] for r in corpus_pipeline.mixed_documents(spark, good, "").collect()) == {5: 2 * copies[5], 7: copies[7]}


def test_pipeline_runs_with_columns_of_any_name(spark, tmp_path):
    rng = random.Random(8)
    sentence = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))
    texts = [sentence(60) for _ in range(30)]
    texts += [texts[0], texts[1] + " end", "too short", None, ""]
    rows = [(i, text, "en", "ab"[i % 2], len(text or ""), "x", 7, None, "y", "z") for i, text in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, kept string, copies int, n_words long, col string, key string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    found = {tuple(row) for row in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    ids = {row[0] for row in found}
    assert ids <= set(range(32)) and len(ids & {0, 30}) <= 1 and len(ids & {1, 31}) <= 1 and len(ids) > 20
    assert all(decoded == hashlib.sha256(texts[i].encode()).hexdigest() for i, _, _, decoded in found)


def test_pipeline_on_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_every_licence_variant_is_named_right_and_equals_plain_dice(spark):
    terms = ["Attribution", "Attribution-ShareAlike", "Attribution-NoDerivatives", "Attribution-NonCommercial",
             "Attribution-NonCommercial-ShareAlike", "Attribution-NonCommercial-NoDerivatives"]
    texts, expected = [], []
    for short, name in zip(["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"], terms):
        for version, kind in (("4.0", "International"), ("3.0", "Unported"), ("2.0", "Generic")):
            texts += [f"This work is licensed under a Creative Commons {name} {version} {kind} License.", f"Text and pictures.\nLicensed under CC {short} {version}\nMore.",
                      f"This work is licensed under the Creative Commons {name} {version} {kind} License"]
            expected += [f"CC-{short}-{version}"] * 3
    found = licences.licence_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["licence"] for r in found} == dict(enumerate(expected)) and len(found) == len(texts)

    def pairs(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(words, words[1:]))

    dice = lambda a, b: 200 * len(a & b) / (len(a) + len(b))
    for row in found:
        scores = {name: max(dice(pairs(row["notice"]), pairs(t)) for n, t in licences.LICENCE_TEMPLATES if n == name) for name, _ in licences.LICENCE_TEMPLATES}
        assert row["dice"] == pytest.approx(max(scores.values())) and row["licence"] == min(n for n in scores if scores[n] == max(scores.values()))
