"""Token alignment, the conversation trie and vector search against brute-force versions, on small made-up rows."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapsync.llm.conversation_trie import conversation_trie
from snapsync.llm.nearest_vectors import nearest_vectors
from snapsync.llm.token_alignment import BYTE_VOCABULARY, PIECE_VOCABULARY, align_tokens, count_links

# Made-up scraps, some of them chosen to confuse tokenizers.
SCRAPS = ["the", " a", "  ", "\n", " \n ", "\t", "'s", "é", "漢字", "▁", "12", "<s>", "<|endoftext|>", "...", "}\r\n", "ing", "😀", "\x1c"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    made_up = ["".join(rng.choices(SCRAPS, k=rng.randint(1, 25))) for _ in range(300)]
    return [None, "", " ", "word", "word ", " word", "aaaa " * 3000, "の" * 5000, *made_up, *made_up[:20]]


def byte_tokens():
    """Both tokenizers of whole texts, and what bytes each id stands for."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, BYTE_VOCABULARY))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, PIECE_VOCABULARY))

    def piece(i):
        text = b.id_to_piece(i)
        return bytes([int(text[3:-1], 16)]) if b.is_byte(i) else text.replace("▁", " ").encode()

    def groups(text):
        whole = (" " + (text or "")).encode()
        ids_a, ids_b = a.encode(whole.decode(), add_special_tokens=False), b.encode(text or "")
        if not text or b"".join(map(piece, ids_b)) != whole:
            return []
        sizes_b = np.cumsum([len(piece(i)) for i in ids_b]).tolist()
        # Sizes of A's tokens follow from its own decoder's alphabet: one character per byte.
        sizes_a = np.cumsum([len(t) for t in ids_a.tokens]).tolist()
        ends = sorted(set(sizes_a) & set(sizes_b))
        inside = lambda ids, sizes, lo, hi: [i for i, s in zip(ids, sizes) if lo < s <= hi]
        return [(inside(ids_a.ids, sizes_a, lo, hi), inside(ids_b, sizes_b, lo, hi)) for lo, hi in zip([0, *ends], ends)]

    return groups


def test_token_alignment(spark, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pairs string").repartition(5)
    got = {r["doc_id"]: r.asDict() for r in count_links(align_tokens(docs)).collect()}
    groups_of = byte_tokens()
    short = lambda t: t is None or len(t) < 4000  # the slow version takes too long for the others
    groups = {i: groups_of(t) for i, t in enumerate(texts) if short(t)}
    links = {i: Counter((a, b) for x, y in g for a in x for b in y) for i, g in groups.items()}
    assert len(got) == len(texts)
    for i, g in groups.items():
        row = got[i]
        listed = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        assert row["groups"] == listed
        counts = (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), sum(links[i].values()))
        assert (row["n_a"], row["n_b"], row["n_groups"], row["n_links"]) == counts


@pytest.mark.parametrize("most_keys", [10_000, 3])
def test_link_counts(spark, texts, most_keys):
    texts = [t for t in texts if t is None or len(t) < 4000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r["doc_id"]: (r["n_best"], r["count_sum"]) for r in count_links(align_tokens(docs), most_keys).collect()}
    groups_of = byte_tokens()
    links = [Counter((a, b) for x, y in groups_of(t) for a in x for b in y) for t in texts]
    documents = Counter(pair for found in links for pair in found)
    highest = defaultdict(int)
    for (a, _), n in documents.items():
        highest[a] = max(highest[a], n)
    for i, found in enumerate(links):
        best = sum(n for (a, b), n in found.items() if documents[a, b] == highest[a])
        assert got[i] == (best, sum(n * documents[pair] for pair, n in found.items()))


def test_no_texts(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert count_links(align_tokens(nothing)).collect() == []


def trie_of(conversations):
    """The nodes of the trie of {id: turns}, built from all prefixes."""
    members, children = defaultdict(list), defaultdict(set)
    for i in sorted(conversations):
        turns = conversations[i]
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(i)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
    leaves, saved, out = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = own + sum(saved[c] for c in children[node])
        ended = ",".join(str(i) for i in members[node] if len(conversations[i]) == len(node))
        out.add(
            (members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]), len(children[node]),
             leaves[node], saved[node], hashlib.sha256(ended.encode()).hexdigest())
        )
    return out


@pytest.mark.parametrize("band, most_keys", [(16, 10_000), (2, 2)])
def test_conversation_trie(spark, band, most_keys):
    # Made-up chat turns: few different ones, one very long conversation, and many equal ones.
    rng = random.Random(8)
    chats = {i: [(rng.choice(["user", "assistant"]), rng.choice(["hi", "no é", ""])) for _ in range(rng.randint(1, 6))] for i in range(-3, 60)}
    chats |= {i: [("user", "hi")] * 3 for i in range(9000, 9100)}
    chats[70] = [("user", "hi")] * 3 + [("user", str(n % 7)) for n in range(300)]
    chats[71] = chats[70][:250]
    rows = [(i, None if n == 0 else n, r if r else None, t or None, "x") for i, turns in chats.items() for n, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(7)
    silent = spark.createDataFrame([(5000,), (5001,), (70,)], "conv_id long")
    got = {tuple(r) for r in conversation_trie(turns, silent, band, most_keys).collect()}
    assert got == trie_of(chats | {5000: [], 5001: []})
    assert conversation_trie(turns.where("false")).collect() == []


def test_nearest_vectors(spark):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((12, 40))
    vectors = {i: (centres[i % 12] + 0.4 * rng.standard_normal(40)).tolist() for i in range(3000)}
    vectors |= {i: vectors[7] for i in range(3000, 4200)}  # one very common vector
    odd = [(9000, None), (9100, []), (9200, [0.0] * 40), (9300, [float("nan")] + [1.0] * 39), (9400, [None] + [1.0] * 39), (9500, [1.0])]
    rows = [*vectors.items(), *odd, (None, vectors[1]), *list(vectors.items())[:50]]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, score string").repartition(6)
    got = defaultdict(list)
    for r in nearest_vectors(table, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["score"], r["vec_id"]))
        assert r["rank"] == len(got[r["query_id"]])
    ids, matrix = np.array(list(vectors)), np.array(list(vectors.values()))
    assert sorted(got) == [i for i in vectors if i % 100 == 0]
    found = 0
    for q, hits in got.items():
        distance = np.sqrt(((matrix - matrix[ids == q]) ** 2).sum(1))
        exact = sorted((d, i) for d, i in zip(distance.tolist(), ids.tolist()) if i != q)[:10]
        found += len({i for _, i in exact} & {i for _, i in hits})
        assert len(hits) == 10 and hits == sorted(hits)
        assert np.allclose([d for d, _ in hits], [distance[ids == i][0] for _, i in hits], rtol=1e-12)
    assert found >= 0.9 * 10 * len(got)


def test_few_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (100, [0.0, 2.0]), (3, [1.0, 1.0])], "vec_id long, embedding array<double>")
    got = {(r["query_id"], r["rank"], r["vec_id"]) for r in nearest_vectors(few, F.col("vec_id") % 100 == 0).collect()}
    assert got == {(0, 1, 3), (0, 2, 100), (100, 1, 3), (100, 2, 0)}
    assert nearest_vectors(few.where("false"), F.lit(True)).collect() == []
