"""The corpus operators against brute-force versions, on small rows made up for these tests."""

import hashlib
import itertools
import json
import os
import random
import string

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from snapsync.llm import (
    contamination,
    exact_duplicates,
    languages,
    licenses,
    mixing,
    near_duplicates,
    personal_data,
    repeated_passages,
    sharding,
    token_counts,
)
from snapsync.llm.components import connected_components
from snapsync.llm.tagger import Tagger

SCHEMA = "doc_id long, text string, lang string, source string, shard string"


def sentence(rng, words):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, a shared passage, odd and empty texts, and a column named like an output."""
    rng = random.Random(4)
    base, passage = sentence(rng, 300), sentence(rng, 60)
    texts = [base, base.upper(), base, None, "", " \n\t", "x", "ÀÉ ß 漢字", passage + " " + passage]
    for _ in range(12):
        words = base.split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
        texts.append(sentence(rng, 40) + "\n" + passage + "\n" + sentence(rng, 40))
    return [(i * 3 + 1, t, "en" if t else None, "s" if i % 3 else None, "z") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, empty, rows):
    fold = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    texts = {i: (t or "").translate(fold) for i, t, *_ in rows}
    for r in exact_duplicates.exact_duplicates(docs).collect():
        same = [i for i, t in texts.items() if t == texts[r.doc_id]]
        digest = hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
        assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (max(same), len(same), r.doc_id == max(same), digest)
        texts[r.doc_id] += ""
    assert exact_duplicates.exact_duplicates(docs).count() == len(rows)
    assert exact_duplicates.exact_duplicates(empty).count() == 0


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_near_duplicates(docs, rows, words, percent):
    def shingles(text):
        w = "".join(c.lower() if c in string.ascii_uppercase else c for c in text or "").split()
        return {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()

    sets = {i: shingles(t) for i, t, *_ in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    found = near_duplicates.near_duplicates(docs, words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), group[i]) for i, s in sets.items()}


def test_segments_miss_no_pair():
    rng = np.random.default_rng(2)
    for percent in (80, 90):
        for size in (5, 9, 10, 19, 40, 333):
            for _ in range(30):
                a = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
                drop = rng.integers(0, size * (100 - percent) // 100 + 1)
                b = a[drop:]
                if drop and 100 * len(b) >= percent * len(a):
                    left = []
                    for keys, spares in (near_duplicates.segment_keys(s, percent) for s in (a, b)):
                        kept = set()
                        for spare in set(spares.tolist()):
                            order = sorted((k % 1009, k) for k, s in zip(keys.tolist(), spares.tolist()) if s == spare)
                            kept |= {k for _, k in order[: len(order) - spare]}
                        left.append(kept)
                    assert left[0] & left[1]


@pytest.mark.parametrize("tile_docs", [1000, 4])
def test_sets_with_one_common_segment(spark, tmp_path, monkeypatch, tile_docs):
    """Sets that all share one key are gathered into the same families whether they fit in one tile or not."""
    monkeypatch.setattr(near_duplicates, "TILE_DOCS", tile_docs)
    random, sets = np.random.default_rng(3), []
    for size in (60, 64, 70, 90, 140, 150):
        base = np.unique(random.integers(0, 2**63, size).astype(np.uint64))
        sets += [base, base[2:], base[:-3], base[4:]]
    order = random.permutation(len(sets))
    sets = [sets[i] for i in order]
    bits = near_duplicates.bitmaps(sets).view(np.int64).tolist()
    described = spark.createDataFrame([(i, len(s), b) for i, (s, b) in enumerate(zip(sets, bits))], "doc_id long, n long, bits array<long>")
    keys = spark.createDataFrame([(i, 5, 0) for i in range(len(sets))], "doc_id long, key long, spare int")
    found = {r.id: r.component for r in near_duplicates._families(described, keys, 80, str(tmp_path)).collect()}
    wanted = {i: min(j for j in range(len(sets)) if order[j] // 4 == order[i] // 4) for i in range(len(sets))}
    assert found == wanted


def test_large_family_is_dealt_once(spark, monkeypatch):
    """Sets of a large family are in one tile each; only the few others under its key meet all of them."""
    monkeypatch.setattr(near_duplicates, "TILE_DOCS", 10)
    rows = spark.range(100).selectExpr("7L AS key", "id AS doc_id", "IF(id < 97, 0, id) AS family", "100L AS owners")
    sizes = spark.range(100).selectExpr("id AS doc_id", "50L AS n")
    tiles = {}
    for r in near_duplicates._family_tiles(rows, sizes, 80).collect():
        tiles.setdefault(r.key, set()).add(r.doc_id)
    assert sum(map(len, tiles.values())) == 97 + 3 * len(tiles) <= 97 + 3 * 10
    assert all({97, 98, 99} <= t for t in tiles.values()) and set().union(*tiles.values()) == set(range(100))


def test_links_of_long_sets(spark):
    """Sets whose bitmaps differ in length, and unrelated ones, against brute force; texts are made up for the test."""
    random, sets = np.random.default_rng(1), []
    for size in (3, 50, 1360, 1400, 2800):
        base = random.integers(0, 2**63, size).astype(np.uint64)
        sets += [np.unique(base[random.random(size) < share]) for share in (1, 0.97, 0.9, 0.8, 0.6)]
    sets = sorted((s for s in sets if len(s)), key=len)
    similar = lambda a, b: 100 * (k := len(np.intersect1d(a, b))) >= 80 * (len(a) + len(b) - k)
    wanted = {i: i for i in range(len(sets))}
    for i in range(len(sets)):
        for j in range(i):
            if similar(sets[i], sets[j]) and wanted[i] != wanted[j]:
                low, high = sorted((wanted[i], wanted[j]))
                wanted.update({k: low for k, v in wanted.items() if v == high})
    found = {i: i for i in range(len(sets))}
    for i, j in near_duplicates.link_tile(sets, 80):
        low, high = sorted((found[i], found[j]))
        found.update({k: low for k, v in found.items() if v == high})
    assert found == wanted

    words = [f"w{i}" for i in range(3000)]
    rows = [(1, " ".join(words[:1340])), (2, " ".join(words[:1400])), (3, " ".join(words[1400:2900])), (4, " ".join(words[1400:2700]))]
    groups = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in groups} == {1: 1, 2: 1, 3: 3, 4: 3}


def test_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (102, 101), (7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component for r in found} == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100}


def test_repeated_passages(docs, empty, rows):
    texts = {i: (t or "").encode() for i, t, *_ in rows}
    starts = {}
    for t in texts.values():
        for k in range(len(t) - 199):
            starts[t[k : k + 200]] = starts.get(t[k : k + 200], 0) + 1
    for r in repeated_passages.repeated_passages(docs).collect():
        text = texts[r.doc_id]
        gone = {b for k in range(len(text) - 199) if starts[text[k : k + 200]] > 1 for b in range(k, k + 200)}
        assert {b for s in r.spans for b in range(s.start, s.end)} == gone
        assert bytes(r.kept) == bytes(c for b, c in enumerate(text) if b not in gone)
    assert repeated_passages.repeated_passages(empty).count() == 0
    cover = repeated_passages.COVER
    assert {(a - b) % repeated_passages.PERIOD for a in cover for b in cover} == set(range(repeated_passages.PERIOD))


def test_token_counts(docs, rows):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    known = tokenizers.Tokenizer.from_file(path)
    count = lambda t: len(known.encode(t, add_special_tokens=False).ids)
    assert {r.doc_id: r.n_tokens for r in token_counts.token_counts(docs).collect()} == {i: count(t or "") for i, t, *_ in rows}
    rng, signs = random.Random(1), "aaaab cdéßΣσς \t\x1c\x85'stre0½Ⅷ٣İﬁ漢й🙂-_<|>#"
    odd = ["".join(rng.choices(signs, k=rng.randint(0, 50))) for _ in range(2000)] + ["a" * 3000, "<|endoftext|>x<|startoftext|>"]
    with open(path, encoding="utf-8") as file:
        assert token_counts.PairMerger(json.load(file)).count(odd) == [count(t) for t in odd]


def test_shards(docs, empty, rows):
    found = sharding.shard_documents(docs, shards=5, bucket_bytes=500).collect()
    assert sorted(r.doc_id for r in found) == [i for i, *_ in rows]
    for shard in range(5):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.grown_shard in (r.shard, 5) for r in found)
    assert {r.doc_id: r.size for r in found} == {i: len((t or "").encode()) + 8 for i, t, *_ in rows}
    assert sharding.shard_documents(empty).count() == 0


def test_shuffled_order_is_repeatable(spark, docs):
    """The same places whatever the session's number of partitions, and another order than that of the ids."""
    places, before = [], spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in (3, 8):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            found = sharding.shard_documents(docs.repartition(partitions), shards=3, bucket_bytes=2000).collect()
            places.append({r.doc_id: (r.shard, r.slot) for r in found})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert places[0] == places[1]
    assert sorted(places[0], key=places[0].get) != sorted(places[0], key=lambda i: (places[0][i][0], i))


def test_languages(spark, small_dir, empty):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    model = languages.learn_languages(docs)
    found = languages.identify_languages(docs, model).join(docs, "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.95 * len(found)
    names, scores = model.predict([None, "", "123 !?", "the thing"])
    assert names[:3] == ["und"] * 3 and names[3] in model.languages and not scores[:3].any()
    assert languages.learn_languages(empty).predict(["text"])[0] == ["und"]


def test_leaks():
    item = "A farmer called Smith has 12 apples and gives 5 apples to Jones before he sells all of the 12 apples to Smith."
    texts = {
        "x. " + item.upper(): "verbatim",
        item.replace("12", "30").replace("Smith", "Brown"): "changed",
        item.replace("12", "30", 1): "changed",  # one number stands for two, but most is the same word for word
        item.replace("12", "30", 1).replace("5", "8").replace("Jones", "Brown"): None,
        "nothing of the kind": None,
        None: None,
    }
    found = contamination.Benchmark([7], [item]).leaks(pa.array(list(texts), pa.string()))
    assert {doc: kind for doc, _, _, kind in found} == {i: k for i, k in enumerate(texts.values()) if k}


def test_leaks_with_longer_values():
    """Numbers with separators and names of several words in place of short ones."""
    item = "If a shop sells 950 red pens to Tom for 3 coins each, how many are left?"
    other = item.replace("950", "1,250").replace("Tom", "Mary Ann").replace("3", "3.50")
    benchmark = contamination.Benchmark([7], [item])
    found = benchmark.leaks(pa.array([other, item, item.upper(), "So: " + other, None], pa.string()))
    assert sorted((doc, kind) for doc, _, _, kind in found) == [(0, "changed"), (1, "verbatim"), (2, "verbatim"), (3, "changed")]


def test_mixture(docs, empty, rows):
    found = mixing.mix_to_targets(docs, keep_share=1.0).collect()
    assert len(found) == len(rows) and all(r.kept for r in found)
    assert mixing.mix_to_targets(empty).count() == 0


def test_mixture_of_many_sources(spark):
    """Every one of 300 sources has a weight of its own, equal to that of a plain fit over the whole array."""
    rng = random.Random(8)
    rows = [(i, "w " * rng.randint(1, 60), f"s{i % 300}", rng.choice("ab"), rng.choice("xy")) for i in range(6000)]
    asked = {"source": {"s7": 0.1, "absent": 0.3}, "lang": {"a": 0.7, "b": 0.3}}
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, topic string")
    found = mixing.mix_to_targets(docs, asked, keep_share=0.6, power=0.5, topic_col="topic").collect()

    amounts = np.zeros((300, 2, 2))
    for i, text, _, lang, topic in rows:
        amounts[i % 300, "ab".index(lang), "xy".index(topic)] += len(text) // 2
    wanted = [np.sqrt(amounts.sum((1, 2))), np.array([0.7, 0.3]), np.sqrt(amounts.sum((0, 1)))]
    wanted[0][7] = 0
    wanted[0] *= 0.9 / wanted[0].sum()
    wanted[0][7], wanted[2] = 0.1, wanted[2] / wanted[2].sum()
    fitted = amounts / amounts.sum()
    for _ in range(200):
        for axis, shares in enumerate(wanted):
            others = tuple({0, 1, 2} - {axis})
            fitted = fitted * np.expand_dims(shares / fitted.sum(others), others)
    place = lambda r: (int(r.source[1:]), "ab".index(r.lang), "xy".index(r.topic))
    weight = np.divide(fitted, amounts / amounts.sum(), where=amounts > 0, out=np.zeros_like(amounts))
    assert len(found) == len(rows) and all(abs(r.weight / weight[place(r)] - 1) < 0.01 for r in found)
    chance = np.zeros_like(amounts)
    for r in found:
        chance[place(r)] = r.probability
    assert abs((chance * amounts).sum() / amounts.sum() - 0.6) < 1e-6 and chance.max() == 1
    assert 0.5 < sum(r.kept for r in found) / len(found) < 0.75


def test_licences(spark):
    text = "Some plain words here.\nReleased under the MIT License.\nThe general idea is free.\nAll rights reserved."
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    model = licenses.LicenceModel([f"{a} {b} of the work is here." for a in ("this", "that", "my") for b in ("part", "end", "rest")] * 20)
    found = licenses.find_licences(docs, model).orderBy("paragraph_no").collect()
    assert [(r.doc_id, r.family) for r in found] == [(1, "mit"), (1, "all rights reserved")]


def test_licence_paragraphs(spark):
    """Standard texts with wrapped lines, a notice inside a paragraph, and a licence without a notice of its own."""
    mit = (
        "MIT License\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated "
        'documentation files (the "Software"), to deal\nin the Software without restriction, including without limitation the rights\nto use, '
        "copy, modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software, subject to the following conditions:\n\n"
        "The above copyright notice and this permission notice shall be included in all\ncopies or substantial portions of the Software."
    )
    texts = [
        mit,
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.",
        "It was a part of the work and the rest is here. This file is licensed under the Apache\nLicense, Version 2.0. That is the end of my part.",
        "You may use this tool under the terms of the Harbour Community Licence.",  # a licence made up for the test
        "The rest of the work is here, and that is the end of it.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = licenses.LicenceModel([f"{a} {b} of the work is here." for a in ("this", "that", "my") for b in ("part", "end", "rest")] * 20)
    found = [(r.doc_id, r.family) for r in licenses.find_licences(docs, model).orderBy("doc_id", "paragraph_no").collect()]
    assert found == [(0, "mit")] * 3 + [(1, "mozilla"), (2, "apache"), (3, "unknown")]


def test_personal_data(spark):
    # addresses and numbers made up for this test
    text = "ask bob@mail.example.org, 10.20.30.40 or 300.1.1.1, 4539 1488 0343 6467, +1 (555) 010-9999."
    found = [(k, text[a:b]) for k, a, b in personal_data.pattern_spans(text)]
    assert found == [("email", "bob@mail.example.org"), ("ip", "10.20.30.40"), ("card", "4539 1488 0343 6467"), ("phone", "+1 (555) 010-9999")]
    tagger = personal_data.train_tagger([f"{'word ' * (i % 9)}{text} and {i} more" for i in range(60)])
    odd = "please write to ann @ mail.example.org today"
    docs = spark.createDataFrame([(1, text), (2, odd), (3, None), (4, "no data")], "doc_id long, text string")
    spans = {r.doc_id: [s.text for s in r.spans] for r in personal_data.find_personal_data(docs, tagger).collect()}
    assert spans[1] == [t for _, t in found] and spans[3] == spans[4] == []
    assert personal_data.find_personal_data(docs, None).count() == 4


def test_rare_personal_data_is_learned(spark):
    """One address, made up for the test, among many texts with years and prices."""
    texts = [f"In {1500 + i} it cost {i + 10} coins." for i in range(400)] + ["write to ann@mail.example.org today"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    tagger = personal_data.learn_personal_data(docs, training_pieces=5)
    assert tagger is not None
    seen = personal_data.tagged_spans(["write to bob @ mail.example.org today", texts[7]], tagger)
    assert [s[0] for s in seen[0]] == ["email"] and not seen[1]


def test_personal_data_of_long_texts_is_learned(spark):
    """Addresses, made up for the test, that stand only deep inside one long text."""
    long = "word " * 9000 + "".join(f"write to ann{i}@mail.example.org today, " for i in range(30)) + "word " * 9000
    docs = spark.createDataFrame([(long,), (None,), ("In 1500 it cost 10 coins.",)], "text string")
    tagger = personal_data.learn_personal_data(docs, training_pieces=20)
    assert [s[0] for s in personal_data.tagged_spans(["write to bob @ mail.example.org today"], tagger)[0]] == ["email"]
    assert personal_data.learn_personal_data(docs.where("text is null")) is None


def test_decoding_of_runs():
    """Runs of several lengths take the tags that the best of all sequences has."""
    rng = np.random.default_rng(5)
    tagger, bounds = Tagger(3, hidden=2), np.array([0, 2, 7, 8, 12])
    tagger.p["step"], emit = rng.normal(size=(3, 3)), rng.normal(size=(12, 3))
    found = tagger.decode(emit, bounds)
    for a, b in zip(bounds[:-1], bounds[1:]):
        score = lambda tags: emit[np.arange(a, b), tags].sum() + tagger.p["step"][tags[:-1], tags[1:]].sum()
        best = max((np.array(t) for t in itertools.product(range(3), repeat=b - a)), key=score)
        assert (found[a:b] == best).all()


def test_long_stretch_is_decoded_as_a_whole():
    """A window's place must not matter: a span keeps its limits wherever it stands in a row of numbers."""
    # numbers and addresses made up for the test
    texts = [f"{'12, ' * (i % 9)}write to ann{i}@mail.example.org now, {'34, ' * (i % 7)}" for i in range(80)]
    tagger = personal_data.train_tagger(texts)
    for n in range(8, 24):
        text = "12, " * n + "write to bob @ mail.example.org now, " + "34, " * 20
        assert "bob @ mail.example.org" in [text[a:b] for _, a, b in personal_data.tagged_spans([text], tagger)[0]]


def test_tagger_gradients():
    rng = np.random.default_rng(0)
    tagger = Tagger(3, hidden=4)
    x, y = rng.integers(0, 9, (2, 5)), rng.integers(0, 3, (2, 5))
    grads = tagger.loss(x, y)[1]
    for name, value in tagger.p.items():
        at = tuple(0 for _ in value.shape) if not name.endswith("_in") else (x[0, 1], 3)
        slope = 0.0
        for step in (1e-5, -1e-5):
            value[at] += step
            slope += np.sign(step) * tagger.loss(x, y)[0] / 2e-5
            value[at] -= step
        assert abs(slope - grads[name][at]) < 1e-6


def test_shared_instruction_is_no_leak():
    """Many items begin alike; only what they go on with tells of one of them."""
    rng = random.Random(12)
    instruction = "read the following story with care and then answer the question that stands below it"
    items = [f"{instruction} {sentence(rng, 30)}" for _ in range(50)]
    texts = pa.array([instruction, f"{instruction} {sentence(rng, 40)}", items[3], "so " + items[4][len(instruction) :]], pa.string())
    found = contamination.Benchmark(list(range(50)), items).leaks(texts)
    assert sorted((doc, item) for doc, item, *_ in found) == [(2, 3), (3, 4)]


def test_items_without_windows():
    items = ["Who wrote the first novel?", "Name it", "12 15 18 21 24 27 30 33 36", None, "where do rivers end"]
    texts = pa.array(["Quiz: who wrote the first novel? Name it.", "12, 15, 18, 21, 24, 27, 30, 33, 36", "who wrote the novel", None, ""], pa.string())
    found = contamination.Benchmark(list("abcde"), items).leaks(texts)
    assert sorted((doc, item, kind) for doc, item, _, kind in found) == [(0, 0, "verbatim"), (1, 2, "verbatim")]


def test_filters_judge_rows_not_ids(spark):
    rng = random.Random(14)
    vocabulary = sentence(rng, 200).split()
    clean, item = [" ".join(rng.choices(vocabulary, k=60)) for _ in range(6)], " ".join(rng.choices(vocabulary, k=40))
    rows = [(None, "12 345"), (None, clean[0]), (None, clean[1]), (7, clean[2]), (7, clean[3]), (7, item), (8, clean[4]), (None, clean[4])]
    docs = spark.createDataFrame([(i, t, "xx", "s", "z") for i, t in rows], SCHEMA)
    texts = lambda df: sorted(r["text"] for r in df.collect())
    model = languages.learn_languages(docs.where("text <> '12 345'").withColumn("doc_id", F.monotonically_increasing_id()))
    known = languages.in_known_languages(docs, model)
    assert known.schema == docs.schema and texts(known) == sorted(t for _, t in rows[1:])
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert texts(contamination.drop_leaks(docs, benchmark)) == sorted(t for _, t in rows if t != item)
    assert texts(near_duplicates.keep_one_of_each(docs)) == sorted({t for _, t in rows})
    assert mixing.sample_mixture(docs).columns == docs.columns


def test_other_languages_are_unfamiliar(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    model = languages.learn_languages(docs)
    other = (
        "Dom mojego przyjaciela znajduje się niedaleko dworca i każdego ranka razem jedziemy pociągiem do pracy, "
        "ponieważ postanowiliśmy nie używać samochodu kiedy pada deszcz"
    )
    assert languages.in_known_languages(docs.limit(1).select(F.lit(other).alias("text")), model).count() == 0
    lettered = docs.where(F.col("text").rlike("[A-Za-z]"))
    assert languages.in_known_languages(docs, model).count() == lettered.count()
