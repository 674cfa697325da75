"""The text operators against brute force, on small tables made up for the tests.

Every table has odd rows: null and empty texts, no id, repeated rows, a long
text, and columns whose names the operators use themselves.
"""

import hashlib
import os
import random
import re
import zlib
from array import array
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfcheck.llm import decontamination, language, licences, line_runs, packing, personal_data, queries, simhash
from shelfcheck.llm.components import connected_components
from shelfcheck.llm.token_counts import CountTree, recount
from shelfcheck.llm.tokens import WIDTH

SCHEMA = "doc_id long, text string, n_lines string, hits string, language string, owner string, text_key string"


def made_up_texts(seed=5, n=120):
    random.seed(seed)
    words = ["alpha", "Beta", "gamma,", "delta", "ÉCOLE", "naïve", "x", "\t", "42", "end."]
    texts = [" ".join(random.choices(words, k=random.randint(1, 60))) for _ in range(n)]
    texts = [t.replace(" end.", "\n") for t in texts]
    return [*texts, texts[0], texts[1] + " more", texts[2] + "\n\n", None, "", " ", "\n", " ".join(texts) * 3]


@pytest.fixture(scope="module")
def rows():
    texts = made_up_texts()
    found = [(k, t, *["kept"] * 5) for k, t in enumerate(texts)]
    return [*found, found[3], (None, texts[4], "kept", *[None] * 4), (None,) * 7]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def test_lines(spark, docs, rows):
    def key(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    owners = defaultdict(set)
    for doc, text, *_ in rows:
        for line in (text or "").split("\n"):
            if doc is not None:
                owners[key(line)].add(doc)
    expected = Counter()
    for doc, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc is None or len(key(x)) < 10 or min(owners[key(x)]) == doc]
        expected[doc, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    found = line_runs.dedup_lines(docs)
    assert Counter(map(tuple, found.select("doc_id", "text", "n_lines", "n_dropped").collect())) == expected
    assert set(found.columns) == {*docs.columns, "n_dropped"}


def test_saved_lines_count_for_later_documents(spark, tmp_path):
    lines = [f"a line that has number {k}" for k in range(9)]
    random.seed(8)
    texts = [(k, "\n".join(random.choices(lines, k=4))) for k in range(12)]
    days = [spark.createDataFrame(part, "doc_id long, text string") for part in (texts[:5], texts[5:9], texts[9:])]
    found = []
    for day, docs in enumerate(days):
        folder = str(tmp_path / "runs")
        runs = line_runs.LineRuns.load(spark, str(tmp_path / f"day-{day - 1}"), folder) if day else line_runs.LineRuns(folder)
        found += line_runs.dedup_lines(docs, runs=runs, batches=1).collect()
        runs.save(spark, str(tmp_path / f"day-{day}"))
    at_once = line_runs.dedup_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted(found) == sorted(at_once) and sum(r["n_dropped"] for r in found) > 9


def test_near_duplicates(spark, docs, rows):
    def bits(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))
        shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {doc: bits(text) for doc, text, *_ in rows if doc is not None}
    group = {doc: doc for doc in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
    found = simhash.near_duplicates(docs).collect()
    assert {(r["doc_id"], r["fingerprint"] & 2**64 - 1, r["component_id"]) for r in found if r["doc_id"] is not None} == {
        (doc, prints[doc], group[doc]) for doc in prints
    }
    assert len(found) == len(rows) and all(r["component_id"] is None for r in found if r["doc_id"] is None)
    kept = simhash.keep_one_each(docs).collect()
    assert sorted(r["doc_id"] for r in kept if r["doc_id"] is not None) == sorted(set(group.values()))
    assert sum(r["doc_id"] is None for r in kept) == 2


def test_large_shards_keep_all_links(spark):
    values = [(k, sum(1 << b for b in range(64) if k >> b % 8 & 1 and b < 8)) for k in range(256)]
    nodes = spark.createDataFrame(values, "id long, fingerprint long")
    for tree_size in (16, 2048):
        found = connected_components(simhash.near_links(nodes, 1, tree_size)).collect()
        assert {r["node"]: r["component"] for r in found} == dict.fromkeys(range(256), 0)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(200) if k != 99] + [(7, 7), (3, 4)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {k: 0 if k < 100 else 100 for k in range(201)}
    assert connected_components(links.limit(0)).count() == 0


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_benchmark_windows(spark, docs, rows, block_bytes):
    texts = [t for _, t, *_ in rows if t]
    items = [(1, texts[5][20:260]), (1, texts[5][20:260]), (2, "Beta-42 x"), (3, None), (4, "?!"), (None, texts[9][:150]), (10, texts[9][:90])]
    found = decontamination.mark(docs, spark.createDataFrame(items, "item_id long, text string"), output="hits", block_bytes=block_bytes)
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in items:
        words = word.findall(ascii_lower(text or ""))
        size = min(13, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[k : k + size])].add(item)
    expected = Counter()
    for doc, text, *_ in rows:
        words, hit, of = word.findall(ascii_lower(text or "")), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if items_here := windows.get(tuple(words[k : k + size])):
                    hit |= set(range(k, k + size))
                    of |= items_here
        expected[doc, len(words), len(hit), ",".join(sorted(str(i) for i in of if i is not None))] += 1
    counted = found.select("doc_id", "hits.n_words", decontamination.hit_words(F.col("hits.hits")), F.array_join("hits.items", ","))
    assert Counter(map(tuple, counted.collect())) == expected


def test_packing_is_an_exact_round_trip(spark, docs, rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    length = 64
    pieces = packing.pack(docs, queries.rank_encoder(), length=length, keep_ids=True).collect()
    expected = Counter()
    for doc, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for k in range(0, len(ids), length):
            part = ids[k : k + length]
            expected[doc, k, tuple(part), zlib.crc32(array("I", part).tobytes()), len(ids)] += 1
    assert Counter((r["doc_id"], r["start"], tuple(r["ids"]), r["ids_crc32"], r["doc_tokens"]) for r in pieces) == expected
    sequences = defaultdict(list)
    for r in pieces:
        sequences[r["sequence_id"]].append((r["offset"], r["offset"] + r["length"]))
    for spans in sequences.values():
        spans.sort()
        assert spans[0][0] == 0 and spans[-1][1] <= length
        assert all(a[1] == b[0] for a, b in zip(spans, spans[1:], strict=False))
    assert sum(r["length"] for r in pieces) > 0.95 * length * len(sequences)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert packing.pack(none, queries.rank_encoder()).count() == 0
    assert line_runs.dedup_lines(none).count() == 0
    assert simhash.keep_one_each(none).count() == 0
    assert decontamination.mark(docs, none, item_id="doc_id").where("size(benchmark_hits.hits) > 0").count() == 0
    model = language.train(none, lang="language")
    assert {r[0] for r in language.identify(docs, model).select("language.lang").collect()} == {"und"}
    assert personal_data.find_personal_data(none).count() == 0


def test_token_counts_follow_edits():
    encoder = queries.rank_encoder()()

    def count(text):
        return len(encoder.encode(text)) // WIDTH

    random.seed(2)
    parts = ["a", "the", "don't", "  ", "\n", "12", "é", "x,", "\t"]
    for text in (t or "" for t in made_up_texts(n=60)):
        tree = CountTree.of(text, count, 32)
        for _ in range(6):
            start = random.randint(0, len(text))
            end = min(len(text), start + random.randint(0, 40))
            text = tree.edit(text, start, end, " ".join(random.choices(parts, k=random.randint(0, 9))), count, 32)
            assert tree.total == len(encoder.whole(text))


def test_languages_and_mixed_text(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    found = queries.document_languages(spark, tables).join(queries.table(spark, tables, "documents"), "doc_id")
    assert found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97
    greek, latin = "καλημέρα σας κόσμε ", "good morning to the world "
    model = language.train(spark.createDataFrame([(greek * 9, "el"), (latin * 9, "en")], "text string, lang string"))
    spans = language.identify_text(model, latin * 4 + greek * 2)["spans"]
    assert [(s["start"], s["lang"]) for s in spans] == [(0, "en"), (len(latin) * 4, "el")]
    assert language.identify_text(model, "12 !?") == {"lang": "und", "score": 0.0, "spans": []}


def test_personal_data_by_form_and_label(spark):
    # Made-up numbers and addresses.
    known = [(k, f"Tel: +1 (212) 555-01{k:02d}, mail a.{k}@example.org") for k in range(12)]
    odd = [(50, "tel: 0049-30-1234567."), (51, "note: 0049-30-1234567"), (52, None), (53, "tel: none"), (54, "4111 1111 1111 1111 at 10.0.0.256")]
    found = personal_data.find_personal_data(spark.createDataFrame(known + odd, "doc_id long, text string"))
    spans = {r["doc_id"]: [(personal_data.KINDS[s["kind"]], s["start"], s["end"]) for s in r["spans"]] for r in found.collect()}
    assert spans[3] == [("phone", 5, 22), ("email", 29, 44)]
    assert spans[50] == [("phone", 5, 20)]
    assert spans[51] == spans[52] == spans[53] == [] and spans[54] == [("card", 0, 19)]


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    # Made-up numbers and addresses.
    texts = ["a@example.org, b@example.org at 10.0.0.7", "4111 1111 1111 1111 or +1 212 555 0100, +1 212 555 0101", "none", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in queries.personal_data_in_documents(spark, str(tmp_path)).collect()}
    counts = {k: (r["n_email"], r["n_ip"], r["n_card"], r["n_phone"]) for k, r in found.items()}
    assert counts == {0: (2, 1, 0, 0), 1: (0, 0, 1, 2), 2: (0, 0, 0, 0), 3: (0, 0, 0, 0)}
    spans = "email:0:13,email:15:28,ip:32:40"
    assert found[0]["spans"] == spans and found[0]["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()


def test_labelled_values_are_read_whole():
    # Made-up numbers.
    for value in ("030 123 4567", "(030) 1234567", "12 34 56 78 90", "030.123.4567", "0 30 / 12-34", "555-CALL-NOW", "7" * 90, "x1" * 50):
        for text in (f"Tel: {value}", f"Tel: {value}. 12 people came", f"Tel: {value}, fax: none", f"see tel={value}&id=5"):
            found = next(f for f in personal_data.scan(text)["fields"] if f["label"] == "tel")
            assert text[found["start"] : found["end"]] == value, text
    inside = personal_data.scan("Tel: (030 1234567)")["fields"][0]
    assert (inside["start"], inside["end"]) == (6, 17)


def test_personal_data_is_discovered_from_patterns(spark):
    # Made-up numbers.
    seeds = [f"Tel: +1 (212) 555-01{k:02d}" for k in range(6)] + [f"Please call +1 (212) 555-02{k:02d} today" for k in range(6)]
    national = [f"Tel: 030 123 45{k:02d}" for k in range(9)]
    # The same numbers stand behind a label that no seed has.
    other = [f"Rufnummer: (030) 12345{k:02d}" for k in range(6)] + ["Rufnummer: 040 765 4321"]
    words = ["Please call 030 765 4321 today", "They paid 030 765 4321 coins", "Please call 12 people"]
    texts = [*seeds, *national, *other, *words]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    spans = {texts[r["doc_id"]]: [texts[r["doc_id"]][s["start"] : s["end"]] for s in r["spans"]] for r in found.collect()}
    assert spans["Tel: 030 123 4507"] == ["030 123 4507"]
    assert spans["Rufnummer: 040 765 4321"] == ["040 765 4321"]
    assert spans["Please call 030 765 4321 today"] == ["030 765 4321"]
    assert spans["Please call 12 people"] == spans["They paid 030 765 4321 coins"] == []


def test_licences(spark, docs):
    texts = ["Some words.\nReleased under the MIT License.", "His driving license was found.", None, "Licensed under CC BY-NC 4.0. Enjoy."]
    given = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = licences.find_licences(given, licences.train(docs)).orderBy("doc_id").collect()
    assert [[(x["family"], x["start"]) for x in r["licences"]] for r in found] == [[("mit", 12)], [], [], [("cc-by-nc", 0)]]


def test_wrapped_licence_notices_count_once(docs):
    wrapped = "# This work is licensed under a Creative Commons\n# Attribution-ShareAlike 4.0 International\n# License."
    apache = (
        " * Licensed under the Apache License, Version 2.0 (the \"License\");\n * you may not use this file except in"
        "\n * compliance with the License."
    )
    find = licences._finder(licences.train(docs), licences.PROBABILITY, licences.RESEMBLANCE)
    for text, families in (
        (f"Some words\n{wrapped}\nimport os", ["cc-by-sa"]),
        (f"/*\n{apache}\n */", ["apache"]),
        (f"{wrapped}\n#\n{apache}", ["cc-by-sa", "apache"]),
        ("Released under the MIT License.\nLicensed under CC BY 4.0.", ["mit", "cc-by"]),
    ):
        assert [x["family"] for x in find(text)] == families, text
    first = find(f"Some words\n{wrapped}\nimport os")[0]
    assert (first["start"], first["end"]) == (13, 11 + len(wrapped))


def test_licences_outside_all_families_are_unknown():
    find = licences._finder(licences.fit([]), licences.PROBABILITY, licences.RESEMBLANCE)
    for text in (
        "Licensed under the Microsoft Public License.",
        "Released under the SIL Open Font License 1.1.",
        "This work is licensed under the Academic Free License, version 3.0.",
        "Licensed under the Educational Community License, Version 2.0.",
        "Distributed under the Sleepycat License.",
        "SPDX-License-Identifier: OFL-1.1",
    ):
        assert find(text) == [], text
    for text, family in (
        ("Available under the ISC license.", "isc"),
        ("Licensed under CC BY-ND 3.0", "cc-by-nd"),
        ("This library is free software under the GNU Lesser General Public License.", "lgpl"),
        ("This file is licensed under the Apache License 2.0.", "apache"),
        *((notice, family) for family, notices in licences.NOTICES.items() for notice in notices),
    ):
        assert [x["family"] for x in find(text)] == [family], text


def test_licence_model_is_the_same_on_every_run(spark, docs):
    none = licences.train(docs.limit(0))
    assert none == licences.fit([]) and licences.train(docs) == licences.train(docs.repartition(5))


def test_all_notices_of_a_document_are_returned(spark, tmp_path):
    text = "Released under the MIT License.\n\nSome words.\n\nLicensed under CC BY 4.0."
    spark.createDataFrame([(1, text)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    row = queries.licence_notices(spark, str(tmp_path)).first()
    assert [(x["family"], text[x["start"] : x["end"]]) for x in row["licences"]] == [
        ("mit", "Released under the MIT License."), ("cc-by", "Licensed under CC BY 4.0.")
    ]


def test_line_hashes_match_the_texts(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    texts = {r["doc_id"]: r["text"] for r in queries.table(spark, tables, "documents").collect()}
    for r in queries.repeated_lines(spark, tables).where("n_dropped = 0").collect():
        assert r["kept_sha256"] == hashlib.sha256((texts[r["doc_id"]] or "").encode()).hexdigest()


def test_spans_beside_known_ones():
    rng = random.Random(6)
    for _ in range(300):
        base, more = (
            [{"kind": 0, "start": a, "end": a + rng.randint(1, 9)} for a in rng.choices(range(80), k=rng.randint(0, 9))]
            for _ in range(2)
        )
        expected = [m for m in more if not any(b["start"] < m["end"] and m["start"] < b["end"] for b in base)]
        found = personal_data._beside({"base": base, "more": more})
        assert sorted(map(str, found)) == sorted(map(str, expected))
    assert personal_data._beside(None) == []


def test_token_counts_go_on_from_stored_leaves(spark):
    encoder = queries.rank_encoder()
    whole = encoder().whole
    texts = ["The harbour was quiet, and so was the town. " * 400, "short", "", None]
    edits = "edits array<struct<start: long, end: long, new: string>>"
    first = spark.createDataFrame([(k, t, [(0, 3, "A"), (9000, 9010, " new words ")]) for k, t in enumerate(texts)], f"id long, text string, {edits}")
    stored = recount(first, encoder, keep=True).select("id", "counts.text", "counts.leaves").collect()
    again = spark.createDataFrame(
        [(r["id"], r["text"], r["leaves"], [(5000, 5004, "sea")]) for r in stored],
        f"id long, text string, leaves array<struct<chars: long, tokens: long>>, {edits}",
    )
    for row in recount(again, encoder, leaves="leaves", keep=True).collect():
        counts = row["counts"]
        assert counts["tokens_before"] == len(whole(row["text"])) and counts["tokens_after"] == len(whole(counts["text"]))
        assert counts["chars_encoded"] < 1500
    assert recount(first.limit(0), encoder).count() == 0
