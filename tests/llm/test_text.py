import os
import random
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer, models

from relworks.llm import mixing, quality, sharding, simhash, token_counts, unigram
from tests.llm.rows import SCHEMA, documents, sentence


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def brute_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\r\x0b\x0c":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def brute_groups(ids, linked):
    group = {i: i for i in ids}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(ids)):
        for j in range(i):
            if linked(i, j):
                a, b = sorted((root(ids[i]), root(ids[j])))
                group[b] = a
    return {i: root(i) for i in ids}


def test_simhash_groups_equal_a_comparison_of_all_pairs(docs):
    rows = docs.collect()
    codes = [brute_fingerprint(r.text) for r in rows]
    want = brute_groups([r.doc_id for r in rows], lambda i, j: (codes[i] ^ codes[j]).bit_count() <= 2)
    got = simhash.near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.fingerprint) for r in got) == sorted((r.doc_id, f"{c:016x}") for r, c in zip(rows, codes))
    assert {r.doc_id: r.component_id for r in got} == want
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_different_texts_with_one_id_are_different_documents(spark):
    texts = [sentence(random.Random(i), 50) for i in range(3)]
    rows = [(3, texts[0]), (5, texts[0]), (5, texts[1]), (5, texts[1]), (5, texts[2]), (None, texts[2])]
    kept = simhash.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[2], rows[4], rows[5]], key=str)


def test_chains_of_close_fingerprints_are_one_group(spark):
    rng = np.random.default_rng(5)
    codes = []
    for _ in range(40):
        code = int(rng.integers(0, 2**63)) * 2 + 1
        for step in range(int(rng.integers(1, 12))):
            codes.append(code)
            code ^= sum(1 << int(b) for b in rng.choice(64, size=rng.integers(1, 4), replace=False))
    codes = list(dict.fromkeys(codes))
    want = brute_groups(range(len(codes)), lambda i, j: (codes[i] ^ codes[j]).bit_count() <= 2)
    frame = spark.createDataFrame([(c - (c >> 63 << 64), i) for i, c in enumerate(codes)], "code long, node long")
    edges = [(r.a, r.b) for r in simhash.linked_fingerprints(frame).collect()]
    assert all((codes[a] ^ codes[b]).bit_count() <= 2 for a, b in edges)
    linked = {frozenset(e) for e in edges}
    assert brute_groups(range(len(codes)), lambda i, j: frozenset((i, j)) in linked) == want


def test_long_texts_are_hashed_whole(monkeypatch):
    text = sentence(random.Random(1), 400)
    whole = simhash.fingerprint(text.encode())
    monkeypatch.setattr(simhash, "PART_BYTES", 50)
    assert simhash.fingerprint(text.encode()) == whole
    assert whole % 2**64 == brute_fingerprint(text)


@pytest.fixture(scope="module")
def vocabulary():
    return unigram.load_vocabulary(unigram.default_model())


@pytest.fixture(scope="module")
def library(vocabulary):
    """The same vocabulary in an independent unigram tokenizer."""
    pieces = [(p.decode("utf-8", "replace") if s is not None else f"<{i}>", s if s is not None else -1e9)
              for i, (p, s) in enumerate(zip(vocabulary.pieces, vocabulary.scores))]
    for byte, i in enumerate(vocabulary.byte_ids):
        pieces[i] = (f"<0x{byte:02X}>", -1e9)
    return Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=True))


def test_pieces_equal_an_independent_tokenizer(docs, library):
    for r in unigram.encode(docs).collect():
        want = None if r.text is None else library.encode(" " + r.text, add_special_tokens=False).ids if r.text else []
        assert r.piece_ids == want


def test_pieces_decode_to_the_exact_text(docs):
    both = unigram.decode(unigram.encode(docs), into="decoded").collect()
    assert len(both) == docs.count()
    assert all(r.decoded == r.text for r in both)


def test_counts_equal_the_number_of_pieces(docs, no_docs):
    rows = token_counts.count_pieces(unigram.encode(docs)).collect()
    assert all(r.pieces == len(r.piece_ids or []) for r in rows)
    assert token_counts.count_pieces(no_docs).count() == unigram.encode(no_docs).count() == 0


def test_equal_scores_prefer_the_longest_last_piece():
    vocabulary = unigram.make_vocabulary([f"<0x{b:02X}>" for b in range(256)] + ["▁", "a", "aa", "▁a", "b", "ab", "bb"],
                                         [None] * 256 + [-2.0, -3.0, -4.0, -2.5, -3.0, -6.0, -6.0], list(range(256)))
    words = [b"aaa", b"ab", b"bb", b"abab", b"\xc3\xa9a", b""]
    found = [np.frombuffer(ids, np.int32).tolist() for ids in unigram.Encoder(vocabulary).search(sorted(words, key=len, reverse=True))]
    texts = [[vocabulary.pieces[i] if i > 255 else bytes([i]) for i in ids] for ids in found]
    assert texts == [[b" a", b"b", b"ab"], [b" a", b"aa"], [b" ", b"\xc3", b"\xa9", b"a"], [b" a", b"b"], [b" ", b"bb"], [b" "]]
    counter = token_counts.Counter(vocabulary)
    assert [counter[w] for w in sorted(words, key=len, reverse=True)] == [len(t) for t in texts]


def test_long_texts_without_spaces_are_not_remembered():
    encoder = unigram.Encoder(unigram.load_vocabulary(unigram.default_model()))
    for k in range(20):
        encoder.encode([f"{k:04d}{i}".encode() * 1000 for i in range(20)])
    assert not encoder.known and encoder.encode([b"short words"]) and len(encoder.known) == 2


def test_mix_meets_the_targets(docs, no_docs, spark):
    sized = docs.select(docs.doc_id.alias("id"), "source", mixing.count_words(docs.text).alias("size"))
    rows = mixing.plan_mix(sized).collect()
    words = {r.doc_id: len((r.text or "").split()) for r in docs.collect()}
    assert len(rows) == docs.count() and all(r.size == words[r.id] for r in rows)
    sizes, taken, target = {}, {}, {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size and r.taken == sum(d.words for d in r.draws)
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
    assert all(r.source_size == sizes[r.source] for r in rows)
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in sizes)
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    open_ = [target[s] / w for s, w in zip(sorted(sizes, key=lambda s: (s is None, s or "")), (3, 1, 2) * 9) if target[s] < 2 * sizes[s]]
    assert max(open_) == pytest.approx(min(open_))
    again = mixing.plan_mix(sized.repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))
    assert mixing.mix(no_docs).count() == 0


def test_mixed_documents_have_the_words_taken(docs):
    once = docs.dropDuplicates(["doc_id"])
    sized = once.select(once.doc_id.alias("id"), "source", mixing.count_words(once.text).alias("size"))
    want = {r.id: r.taken for r in mixing.plan_mix(sized).collect() if r.taken}
    texts, got = {r.doc_id: r.text for r in once.collect()}, {}
    mixed = mixing.mix(once)
    assert mixed.columns == docs.columns
    for r in mixed.collect():
        assert texts[r.doc_id].startswith(r.text) and r.n_chars == len(r.text)
        got[r.doc_id] = got.get(r.doc_id, 0) + len(r.text.split())
    assert got == want


def test_mix_takes_documents_without_and_with_repeated_ids(spark):
    rows = [(None if i % 2 else i % 10, f"w{i} " * 9 + "end", "ab"[i % 3 == 0]) for i in range(60)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sum(len(r.text.split()) for r in mixed) == 1.5 * 600
    assert {r.doc_id is None for r in mixed} == {True, False}


def test_whole_documents_are_mixed_without_cutting_any(spark):
    rows = [(i, f"w{i} " * 7, "many") for i in range(100)] + [(100, "v " * 500, "one")]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, source string")
    got = {}
    for r in mixing.mix(docs, whole=True, weights=(1.001, 1), total=1.0).collect():
        got.setdefault(r.source, []).append(len(r.text.split()))
    assert set(got["many"]) == {7} and abs(sum(got["many"]) - 604) <= 4
    assert got["one"] == [500]  # its target is 603 words


def test_quotas_are_split_exactly():
    quotas = np.array([1000, 0, 37, 5000])
    leaves = mixing.split_quotas(quotas, 7, np.random.default_rng(1))
    assert leaves.sum(axis=0).tolist() == quotas.tolist()
    assert np.ptp(leaves.sum(axis=1)) <= 3
    assert mixing.share_out([10, 100, 0], [3, 1, 2], 100, 2) == [20, 80, 0]


@pytest.mark.parametrize("range_rows", [1_000_000, 5])
def test_shards_have_near_equal_sizes(docs, no_docs, monkeypatch, range_rows):
    monkeypatch.setattr(sharding, "RANGE_ROWS", range_rows)
    rows = sharding.deal(docs, shards=4).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert len(rows) == docs.count()
    for r in rows:
        t = texts[r.doc_id]
        assert r.size == len((t or "").encode()) + 1 and r.text_crc32 == (None if t is None else zlib.crc32(t.encode()))
    share, largest = sum(r.size for r in rows) / 4, max(r.size for r in rows)
    by_shard = {s: [r for r in rows if r.shard == s] for s in range(4)}
    for some in by_shard.values():
        assert abs(sum(r.size for r in some) - share) <= largest + share / 32
        assert sorted(r.slot for r in some) == list(range(len(some)))
    groups = {}
    for r in rows:
        groups.setdefault(texts[r.doc_id], []).append(r)
    assert all(len({r.shard for r in g}) == 1 for g in groups.values() if sum(r.size for r in g) < share / 2)
    assert sharding.deal(no_docs).count() == 0


def test_many_copies_share_a_shard_if_one_can_hold_them(spark, monkeypatch):
    monkeypatch.setattr(sharding, "RANGE_ROWS", 20)
    # A third of all texts is null, and the copies of one text weigh more than any shard.
    texts = [None] * 300 + ["y" * 400] * 200 + [f"{i} " * 10 for i in range(400)]
    rows = sharding.deal(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shards=4).collect()
    by_shard = {s: [r for r in rows if r.shard == s] for s in range(4)}
    share = sum(r.size for r in rows) / 4
    for some in by_shard.values():
        assert abs(sum(r.size for r in some) - share) <= 0.05 * share
        assert sorted(r.slot for r in some) == list(range(len(some)))
    assert len({r.shard for r in rows if texts[r.doc_id] is None}) == 1
    assert len({r.shard for r in rows if r.size == 401}) == 4


def test_groups_are_placed_where_most_room_is():
    assert sharding.place_groups([(1, 6), (2, 11), (3, 5), (4, 5), (5, 5)], 2, 20) == ({1: 0, 3: 1, 4: 1}, [4, 0])
    assert sharding.place_groups([], 2, 0) == ({}, [0, 0])


def test_quality_on_held_out_documents(spark, sf01):
    docs, labels = (spark.read.parquet(os.path.join(sf01, f"{t}.parquet")) for t in ("documents", "labels"))
    judged = quality.judge(docs, labels.where("doc_id % 2 = 0"))
    held_out = judged.join(labels.where("doc_id % 2 = 1 AND quality IS NOT NULL"), "doc_id").collect()
    pairs = [(r.judgement.kept, r.quality == 1) for r in held_out]
    assert len(pairs) > 100
    assert sum(a == b for a, b in pairs) >= 0.95 * len(pairs)


def test_sparse_sites_are_shrunk_towards_the_level_above(spark):
    # Made-up sites: a large good one, a large bad one, and two with a single document.
    rows = [(i, "plain words follow here" if s != "bad" and i % 10 else "$$$ %%% *** !!!", s, "en") for i, s in
            enumerate(["good"] * 200 + ["bad"] * 200 + ["new", "other"])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string, lang string, judgement string")
    labels = spark.createDataFrame([(r[0], int("$" not in r[1])) for r in rows[::2]], "doc_id long, quality int")
    judged = quality.judge(docs, labels, into="verdict").collect()
    share = {r.source: r.verdict.path_share for r in judged}
    assert share["bad"] < min(share["new"], share["other"]) <= max(share["new"], share["other"]) < 1
    assert share["good"] > 0.8 and len(judged) == len(rows)


def test_shares_leave_out_the_document_itself(spark):
    # Made-up sites: each document's shares come from the others alone, so a site's only document has those of all others.
    texts = ["plain words follow here", "$$$ %%% *** !!!"]
    rows = [(i, texts[i % 3 == 0], f"s{i % 4}", "en") for i in range(200)] + [(200, texts[0], "alone", "en"), (201, texts[1], "lonely", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(r[0], int("$" not in r[1])) for r in rows], "doc_id long, quality int")
    got = {r.doc_id: r.judgement for r in quality.judge(docs, labels, with_text=False).collect()}
    good = sum("$" not in r[1] for r in rows)
    for i, own in ((200, 1), (201, 0)):
        assert got[i].host_share == pytest.approx((good - own) / (len(rows) - 1), abs=0.002)
        assert got[i].path_share == pytest.approx(got[i].host_share)


def test_quality_of_odd_rows(docs, no_docs, spark):
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 1)], "doc_id long, quality int")
    judged = quality.judge(docs, labels)
    assert judged.columns == [*docs.columns, "judgement"]
    rows = judged.collect()
    assert len(rows) == docs.count()
    assert all(r.judgement.kept == bool((r.text or "").split()) for r in rows)
    assert quality.judge(no_docs, labels).count() == 0
