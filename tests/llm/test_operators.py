"""Every corpus operator against a plain version of its rule, on small tables with odd rows."""

import hashlib
import os
import random
import re

import numpy as np
import pytest

from tabrisk.llm import byte_bpe, decontamination, exact_duplicates, licenses, near_duplicates, repeated_passages, sharding, token_counts, toxicity, web_archive
from tabrisk.llm.suffix_sort import suffix_array
from tabrisk.session import fresh_path

DOCS = "doc_id long, text string, lang string, source string, n_tokens int"


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: copies, near copies, empty, null and long ones, and a repeated row."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefgé", k=draw.randint(2, 7))) for _ in range(300)]
    texts = [" ".join(draw.choices(words, k=n)) for n in (3, 40, 80, 120, 200, 400)]
    near = texts[4].split()
    near[100] = "changed"
    texts += [" ".join(near), texts[3], texts[3].replace(" ", "\n", 5) + " ", None, "", "  \n", "one", texts[5] * 12, "x" * 70_000]
    rows = [(i, text, draw.choice(["en", "de", None]), draw.choice(["a", "b", None]), None) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[2]], DOCS).repartition(3)


@pytest.fixture(scope="module")
def texts(docs):
    return {row.doc_id: row.text or "" for row in docs.collect()}


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def shingles(text, width):
    words = text.encode().lower().split()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


def test_near_duplicates_link_what_overlaps_enough(docs, texts, none):
    found = {row.doc_id: row for row in near_duplicates.near_duplicate_groups(docs, 3, 85).collect()}
    sets = {i: shingles(text, 3) for i, text in texts.items()}
    lead = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    lead[i] = min(lead[i], lead[j])
    assert {i: (row.n_shingles, row.component_id) for i, row in found.items()} == {i: (len(sets[i]), lead[i]) for i in sets}
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert near_duplicates.drop_near_duplicates(docs).columns == docs.columns


def test_near_duplicates_of_one_text_are_linked_without_comparing_all_pairs(spark):
    """Made-up copies of one text with words changed at random, most of them too different to be linked with each other."""
    draw = random.Random(3)
    base = [f"w{i}" for i in range(150)]
    copies = {i: [f"{i}x{k}" if draw.random() < i % 8 / 100 else word for k, word in enumerate(base)] for i in range(400)}
    for i in range(300, 320):  # a second family inside the first, and two texts that only a changed copy connects
        copies[i] = [*copies[7][:140], *copies[i][140:]]
    sets = {i: shingles(" ".join(words), 3) for i, words in copies.items()}
    lead = {i: i for i in sets}
    links = [(i, j) for i in sets for j in range(i) if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    while any(lead[i] != lead[j] for i, j in links):
        for i, j in links:
            lead[i] = lead[j] = min(lead[i], lead[j])
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in copies.items()], "doc_id long, text string").repartition(4)
    found = {row.doc_id: row.component_id for row in near_duplicates.near_duplicate_groups(docs, 3, 85).collect()}
    assert found == lead
    apart = len(set(lead.values()))
    assert apart > 50
    families = spark.createDataFrame([(i, 0) for i in copies], "doc_id long, family long")
    members = near_duplicates._members(docs, families, 3, 85)
    pairs = near_duplicates._candidates(members, spark.createDataFrame(list(lead.items()), "node long, component long"), 85)
    assert pairs.count() < apart


def test_near_duplicates_at_the_threshold_are_not_missed(spark):
    """Made-up pairs that share exactly 80 of 100 words."""
    pairs = 3000
    rows = [(2 * i + side, " ".join([*(f"{i}c{k}" for k in range(80)), *(f"{i}s{side}{k}" for k in range(10))])) for i in range(pairs) for side in (0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert near_duplicates.near_duplicate_groups(docs, 1, 80).where("kept").count() == pairs


@pytest.mark.parametrize("digest", [exact_duplicates.sha256, lambda text: exact_duplicates.F.substring(text, 1, 1)])
def test_exact_duplicates_keep_the_longest_even_when_digests_collide(docs, texts, none, digest):
    docs = docs.dropDuplicates(["doc_id"])
    plain = {i: re.sub(r"[\x20\x09-\x0D]", "", text) for i, text in texts.items()}
    for row in exact_duplicates.exact_duplicate_groups(docs, digest=digest).collect():
        same = [i for i in plain if plain[i] == plain[row.doc_id]]
        assert (row.keep_id, row.group_size) == (min(same, key=lambda i: (-len(texts[i]), i)), len(same))
        assert row.kept == (row.doc_id == row.keep_id)
    assert exact_duplicates.exact_duplicate_groups(none).count() == 0


def test_exact_duplicates_are_dropped_row_by_row(spark):
    rows = [(1, "same row"), (1, "same row"), (2, "a longer text"), (3, "a longer text"), (3, "unique"), (4, None), (4, ""), (5, "same  row"), (None, "unique"), (6, "alone"), (6, "alone ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = sorted(map(tuple, exact_duplicates.drop_exact_duplicates(docs).where("doc_id is not null").collect()), key=str)
    assert [(i, text or "") for i, text in kept] == [(2, "a longer text"), (3, "unique"), (4, ""), (5, "same  row"), (6, "alone ")]
    groups = {row.doc_id: row.keep_id for row in exact_duplicates.exact_duplicate_groups(docs).collect()}
    assert groups == {1: 5, 2: 2, 3: 2, 4: 4, 5: 5, 6: 6}


def test_exact_duplicate_state_goes_on_in_a_later_run(spark, docs):
    folder = fresh_path(spark, "state-test")
    exact_duplicates.exact_duplicate_groups(docs.where("doc_id = 3"), folder).collect()
    later = {row.doc_id: row for row in exact_duplicates.exact_duplicate_groups(docs.where("doc_id = 7"), folder).collect()}
    assert (later[7].keep_id, later[7].group_size) == (3, 2)


def test_colliding_digests_stay_apart_over_feeds(spark):
    folder = fresh_path(spark, "feeds-test")
    feeds = [[(1, "apple pie")], [(2, "avocado")], [(3, "avocado "), (4, "apple pie"), (5, "bread")]]
    for rows in feeds:
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        found = exact_duplicates.exact_duplicate_groups(docs, folder, lambda text: exact_duplicates.F.substring(text, 1, 1)).collect()
    assert {row.doc_id: (row.keep_id, row.group_size) for row in found} == {1: (1, 2), 2: (3, 2), 3: (3, 2), 4: (1, 2), 5: (5, 1)}


def test_decontamination_finds_every_window(spark, docs, none):
    text = docs.where("doc_id = 5").first().text
    items = [(1, " ".join(text.encode().upper().decode().split()[50:80])), (2, "One"), (3, None), (None, "one"), (4, "?!"), (5, "not in any text at all")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {row.doc_id: row for row in decontamination.contamination(docs, benchmark).collect()}
    assert (found[5].n_words, found[5].n_hit, found[5]["items"], found[5].contaminated) == (400, 30, ["1"], True)
    assert (found[13].n_hit, found[13]["items"]) == (360, ["1"])
    assert (found[12].n_hit, found[12]["items"]) == (1, ["2"])
    assert sum(row.n_hit > 0 for row in found.values()) == 3 and found[9].n_words == 0
    assert decontamination.contamination(none, benchmark).count() == 0
    cut = {row.doc_id: row.text for row in decontamination.remove_spans(docs, benchmark).collect()}
    assert cut[5] == " ".join(text.split()[:50] + text.split()[80:]) and cut[9] is None


def test_repeated_passages_match_a_count_of_all_windows(docs, texts, none, monkeypatch):
    width = 60
    data = {i: text.encode() for i, text in texts.items()}
    rows = [(row.doc_id, (row.text or "").encode()) for row in docs.collect()]
    windows = {}
    for _, text in rows:
        for i in range(len(text) - width + 1):
            windows[text[i : i + width]] = windows.get(text[i : i + width], 0) + 1
    expected = {}
    for doc, text in data.items():
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - width + 1):
            if windows[text[i : i + width]] > 1:
                gone[i : i + width] = True
        expected[doc] = (int(gone.sum()), bytes(np.frombuffer(text, np.uint8)[~gone]))
    for most in (4_000, 1):
        monkeypatch.setattr(repeated_passages, "MOST_STRETCHES", most)
        found = repeated_passages.remove_repeats(docs, width).collect()
        assert len(found) == len(rows)
        assert {row.doc_id: (row.n_removed, bytes(row.kept)) for row in found} == expected
    assert repeated_passages.remove_repeats(none).count() == 0


def test_suffix_array_orders_all_suffixes():
    draw = random.Random(3)
    for _ in range(300):
        text = [draw.randint(0, draw.choice([1, 3, 256])) for _ in range(draw.randint(1, 50))]
        assert suffix_array(np.array(text), 100).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_token_counts_equal_the_library(docs, texts, none):
    from tokenizers import Tokenizer

    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    found = token_counts.count_tokens(docs, path).collect()
    assert len(found) == docs.count()
    assert all((row.n_tokens, row.n_bytes) == (len(library.encode(texts[row.doc_id], add_special_tokens=False)), len(texts[row.doc_id].encode())) for row in found)
    odd = ["a\x1cb c", "É<|endoftext|>x. <|STARTOFTEXT|>", "ΑΣ ΑΣα.", "don't, I'LL.. x!.", "é ́e a\x85b", "4５.", "..."]
    assert token_counts.WordCounter(path).count([text.encode() for text in odd]) == [len(library.encode(text, add_special_tokens=False)) for text in odd]
    assert token_counts.count_tokens(none, path).count() == 0


def test_byte_bpe_round_trip(docs, texts, none, monkeypatch):
    path = vocabulary("byte_bpe_50k.tiktoken")
    encoding = byte_bpe.load_encoding(path)
    odd = "a  b\n\n c's \t　x\x1c y" * 50
    assert encoding.encode_ordinary(odd) == sum((encoding.encode_ordinary(piece) for piece in byte_bpe.pieces(odd, 7)), [])
    for row in byte_bpe.decode(byte_bpe.encode(docs, path), path).collect():
        assert row.ids == encoding.encode_ordinary(texts[row.doc_id]) and row.decoded == texts[row.doc_id].encode()
    assert byte_bpe.encode_checked(none, path).count() == 0


def test_shards_are_even_and_hold_the_mixture(spark, docs, none):
    rows = spark.range(900).selectExpr("id as doc_id", "'x' as text", "if(id % 3 = 0, 'hot', if(id % 3 = 1, null, 'b')) as source")
    placed = sharding.assign_shards(rows).collect()
    for shard in range(8):
        own = [row for row in placed if row.shard == shard]
        assert sorted(row.slot for row in own) == list(range(len(own))) and len(own) in (112, 113)
        assert all(36 <= sum(row.source == source for row in own) <= 39 for source in ("hot", None, "b"))
    assert sharding.assign_shards(docs).count() == docs.count() and sharding.assign_shards(none).count() == 0


def test_shards_hold_every_row_once(spark):
    """Repeated rows, rows without an id and a column of the folders' name."""
    rows = [(i % 20 or None, "same" if i % 3 else None, "ab"[i % 2], i % 4) for i in range(60)]
    path = fresh_path(spark, "shards-test")
    sharding.write_shards(spark.createDataFrame(rows, "doc_id long, text string, source string, shard int"), path, 4)
    found = spark.read.parquet(path)
    assert sorted(map(str, found.drop("shard_").collect())) == sorted(map(str, spark.createDataFrame(rows, "doc_id long, text string, source string, shard int").collect()))
    assert [row["count"] for row in found.groupBy("shard_").count().collect()] == [15] * 4


def test_spans_are_cut_whatever_the_columns_are_called(spark):
    docs = spark.createDataFrame([(1, "one two, three four", 7), (None, "one two", 8), (2, None, 9)], "doc_id long, text string, cut int")
    benchmark = spark.createDataFrame([(1, "Two three")], "item_id long, text string")
    found = {row.cut: row.text for row in decontamination.remove_spans(docs, benchmark).collect()}
    assert found == {7: "one four", 8: "one two", 9: None}


def test_toxicity_on_held_out_texts(spark, none):
    """Made-up insults mark the toxic texts."""
    draw = random.Random(1)
    rows = [(i, " ".join([*draw.choices(["sun", "tree", "walk", "blue", "stone"], k=draw.randint(5, 60)), *["grumbleface"] * (i % 5 == 0)]), draw.choice(["en", None]), "s", 0) for i in range(1500)]
    docs = spark.createDataFrame([*rows, (5000, None, None, None, None)], DOCS)
    labels = spark.createDataFrame([*[(i, int(i % 5 == 0)) for i in range(1000)], (7, None), (None, 1), (9999, 1)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    held = toxicity.score(docs, model).where("doc_id >= 1000").collect()
    assert len(held) == 501 and np.mean([row.toxic == (row.doc_id < 5000 and row.doc_id % 5 == 0) for row in held]) > 0.98
    assert toxicity.drop_toxic(docs, model).columns == docs.columns
    assert toxicity.score(docs, toxicity.fit(none, labels)).select("score").distinct().count() == 1


def test_toxicity_learns_from_every_labelled_text(spark, monkeypatch):
    """Each made-up insult occurs in two texts only, so that a part of the labels would miss most of them."""
    monkeypatch.setattr(toxicity, "REPLICA", 300)
    words = ["".join(chr(97 + (i * p) % 26) for p in (3, 5, 7, 11, 17)) + str(i) for i in range(800)]
    table = [(i, "en", f"some calm words about day {i % 90} " + (words[i // 4] if i % 2 else "and night")) for i in range(1600)]
    docs = spark.createDataFrame(table, "doc_id long, lang string, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(1600)], "doc_id long, toxic int")
    seen = []
    monkeypatch.setattr(toxicity, "_untrained", lambda counts, clean, toxic, *rest, plain=toxicity._untrained: seen.append(clean + toxic) or plain(counts, clean, toxic, *rest))
    model = toxicity.fit(docs, labels)
    assert 1100 < seen[0] < 1300  # all but the quarter that calibrates
    scores = toxicity.score(docs, model).collect()
    assert np.mean([row.toxic == (row.doc_id % 2 == 1) for row in scores]) > 0.95
    assert np.array_equal(model.embeddings, toxicity.fit(docs.repartition(5), labels).embeddings)


def test_licences_follow_the_first_rule_that_fits(spark, none):
    names = {name: wording for name, wording in licenses.SENTENCES.items()}
    texts = [names["bsd-intro"] + ":\n\n1. " + names["bsd-source"] + ".\n2. " + names["bsd-binary"] + ".", "Some prose.\nReleased under the MIT License.", "Licensed under the Apache License, Version 2.0. More", "the MIT licence is short", None, ""]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    found = {row.doc_id: row.licenses for row in licenses.find_licenses(docs).collect()}
    assert found == {0: ["BSD-2-Clause"], 1: ["MIT"], 2: ["Apache-2.0"], 3: [], 4: [], 5: []}
    assert licenses.find_licenses(none).count() == 0


GPL_NOTICE = """
# Copyright (C) 2020 Example
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU General Public License for more details.
"""
BSD_TEXT = """Copyright (c) 2020, Example
Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""


def licences_of(text):
    return licenses.match_rules(licenses.sentence_ids(text, licenses.recogniser(licenses.SENTENCES)), licenses.RULES)


def test_licences_in_wrapped_notices():
    assert licences_of(GPL_NOTICE) == ["GPL-3.0-or-later"]
    assert licences_of(GPL_NOTICE.replace("# ", "").replace("#", "")) == ["GPL-3.0-or-later"]
    assert licences_of(BSD_TEXT) == ["BSD-3-Clause"]
    assert licences_of(BSD_TEXT.partition("3. ")[0]) == ["BSD-2-Clause"]
    clauses = BSD_TEXT.split("\n\n")
    far = "\n\n".join([*clauses[:3], "One.", "Two.", "Three.", clauses[3]])
    assert licences_of(far) == ["BSD-2-Clause"]


@pytest.mark.parametrize("text, expected", [
    ("This project is licensed under the MIT License - see the LICENSE.md file", ["MIT"]),
    ("This project is not licensed under the MIT License.", []),
    ("This project is not currently licensed under the MIT License.", []),
    ("Previously released under the GPLv2; now proprietary.", []),
    ("It was never distributed under the Apache License 2.0 or the MIT License.", []),
    ("No longer under the GPL but now licensed under the MIT License.", ["MIT"]),
    ("Permission is granted under the terms of the MIT license.", ["MIT"]),
    ("# Example\n\n## Licence\n\nMIT\n", ["MIT"]),
    ("SPDX-License-Identifier: MIT OR Apache-2.0", ["MIT", "Apache-2.0"]),
    ("License: GPL-2+", ["GPL-2.0-or-later"]),
    ("Released under the GNU GPLv3.", ["GPL-3.0-only"]),
    ("It is available under the terms of the GNU AGPL v3.0 or later.", ["AGPL-3.0-or-later"]),
    ("Licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.", ["CC-BY-SA-3.0"]),
    ("Distributed under the 3-clause BSD license.", ["BSD-3-Clause"]),
    (GPL_NOTICE.replace("software: you", "software; you").replace("Foundation, either version 3", "Foundation; either version 2"), ["GPL-2.0-or-later"]),
    (GPL_NOTICE.replace("General", "Lesser General").replace("version 3", "version 2.1"), ["LGPL-2.1-or-later"]),
    ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed", ["MPL-2.0"]),
    ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.", ["ISC"]),
])
def test_licences_in_common_statements(text, expected):
    assert licences_of(text) == expected


def test_archives_round_trip_in_key_order(spark):
    """Made-up pages, one of which holds what looks like a record."""
    body = "é" * 80 + "\r\n\r\nWARC/1.0\r\n"
    rows = [(9, "http://www.b.org/x", body), (3, "https://a.org/", body), (4, None, None), (5, "u\r\nv", "s" * 99), (6, "http://a.org", "s" * 99), (7, "http://[bad", body + "\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    path = fresh_path(spark, "archive-test")
    web_archive.write_archives(pages, path)
    found = web_archive.capture_histories(web_archive.read_captures(spark, path)).collect()
    html = {page: (text or "").encode() for page, _, text in rows}
    assert {row.page_id: (row.payload_bytes, row.payload_digest) for row in found} == {page: (len(text), hashlib.sha256(text).hexdigest()) for page, text in html.items()}
    assert {row.page_id: row.refers_to for row in found if row.record_type == "revisit"} == {9: 3}
    keys = [(row.url_key or "", row.captured_at, row.page_id) for row in found]
    assert keys == sorted(keys)


def test_archives_of_other_writers(spark):
    """A made-up archive with an information record first, a request, and a response without a digest."""
    def record(kind, block, *fields):
        head = ["WARC/1.0", f"WARC-Type: {kind}", "WARC-Record-ID: <urn:uuid:0>", "WARC-Date: 2024-01-01T00:00:00Z", *fields, f"Content-Length: {len(block)}"]
        return "\r\n".join(head) + "\r\n\r\n" + block + "\r\n\r\n"

    target, http = "WARC-Target-URI: http://a.org/", "Content-Type: application/http; msgtype=response"
    text = record("warcinfo", "software: test\r\n") + record("request", "GET / HTTP/1.1\r\n\r\n", target) + record("response", "HTTP/1.1 200 OK\r\n\r\nhello", target, http)
    text += record("revisit", "HTTP/1.1 304 Not Modified\r\n\r\n", target, http, "WARC-Payload-Digest: sha1:ABC") + record("resource", "plain", target, "Content-Type: text/plain")
    path = fresh_path(spark, "foreign-archive")
    spark.createDataFrame([(text[:-4],)], "value string").coalesce(1).write.option("lineSep", "\r\n\r\n").text(path)
    found = web_archive.read_captures(spark, path).collect()
    assert [(row.page_id, row.url_key, row.record_type, row.payload_bytes) for row in found] == [(None, "org,a)/", "response", 5), (None, "org,a)/", "revisit", None), (None, "org,a)/", "resource", 5)]
    assert [row.payload_digest for row in found] == [hashlib.sha256(b"hello").hexdigest(), "ABC", hashlib.sha256(b"plain").hexdigest()]


def test_loser_tree_merges_runs():
    draw = random.Random(2)
    for _ in range(100):
        runs = [sorted((draw.randrange(50),) for _ in range(draw.randrange(6))) for _ in range(draw.randrange(9))]
        assert list(web_archive.LoserTree(runs)) == sorted(row for run in runs for row in run)
