"""Packing, conversation beginnings and spelling variants against plain versions. All texts and chat turns are made up for the tests."""

import random
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillcast.llm import bpe, checksums, packing, prefix_trie, spelling, token_ids

ODD_TEXTS = [None, "", " \n\t", "Ünï çödé", "日本語 テキスト 👍🏽", "a<|endoftext|> b", " " * 60_000 + "x", "long " * 3_000]


def test_fast_ids_equal_the_library():
    library = Tokenizer.from_str(bpe.read_vocabulary().decode())
    encoder = token_ids.load(token_ids.read_vocabulary())
    for text in ODD_TEXTS:
        assert encoder.ids(text).tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_checksums_of_spans():
    data, draw = random.Random(1).randbytes(5000), random.Random(2)
    spans = [sorted(draw.choices(range(5001), k=2)) for _ in range(100)] + [[0, 0], [0, 5000]]
    before, upto = (np.array([zlib.crc32(data[:span[end]]) for span in spans]) for end in (0, 1))
    found = checksums.span_crc32(before, upto, np.array([b - a for a, b in spans]))
    assert found.tolist() == [zlib.crc32(data[a:b]) for a, b in spans]


@pytest.mark.parametrize(
    "histogram",
    [{}, {1: 1}, {1024: 7}, {1: 10**9}, {700: 10**6, 3: 5}, {342: 10_007, 1023: 5}, {n: n for n in range(1, 1025)}],
    ids=["none", "one", "full", "tiny", "hot", "a third", "all"],
)
def test_plans_place_every_piece_once_with_little_padding(histogram):
    packs = packing.share_out(packing.shortest_pack_first(histogram, 1024), 1024, 32)
    assert all(fill == sum(part for _, _, part in parts) <= 1024 for fill, _, parts in packs)
    tokens = sum(length * n for length, n in histogram.items())
    assert 1024 * sum(n for _, n, _ in packs) <= 1.05 * tokens + 4 * 1024
    covered = Counter()
    for length, first, last, start, part, _, _ in packing.places(packs, histogram):
        assert 0 <= first <= last < histogram[length] and start + part <= length
        covered[length] += part * (last - first + 1)
    assert covered == Counter({length: length * n for length, n in histogram.items()})


def test_packed_documents_are_whole(spark, documents, tmp_path):
    vocabulary, library = token_ids.read_vocabulary(), Tokenizer.from_str(bpe.read_vocabulary().decode())
    texts = ODD_TEXTS + [" ".join(random.Random(i).choices(("river", "stone", "a", "bridge"), k=7 * i)) for i in range(60)] + ["same text " * 80] * 30
    rows = [*enumerate(texts), (3, texts[3])]
    packing.token_pieces(documents(rows, extra="start"), vocabulary).write.parquet(f"{tmp_path}/pieces")
    placed = packing.pack(spark.read.parquet(f"{tmp_path}/pieces"), "length")
    checksum = packing.part_checksum(packing.F.col("piece.checksums"), packing.F.col("cut"), packing.F.col("length"))
    ids = {i: np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4") for i, text in rows}
    sequences, covered = defaultdict(list), Counter()
    for row in placed.select("*", checksum.alias("crc")).collect():
        start, own = row.piece.start + row.cut, ids[row.piece.doc_id]
        assert row.piece.doc_tokens == len(own) and row.crc == zlib.crc32(own[start : start + row.length].tobytes())
        sequences[row.sequence_id].append((row.offset, row.length))
        covered[row.piece.doc_id] += row.length
    assert covered == Counter({i: len(own) for i, own in ids.items()}) + Counter({3: len(ids[3])})
    for parts in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(parts))]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 1024


def test_no_documents_give_no_sequences(documents):
    pieces = packing.token_pieces(documents([]), token_ids.read_vocabulary())
    assert packing.pack(pieces, "length").count() == 0


def test_queue_keeps_its_order_on_disk():
    draw = random.Random(3)
    items, queue = [(draw.randrange(20), draw.randrange(9)) for _ in range(300)], prefix_trie.SpillingQueue(in_memory=7)
    for item in items[:200]:
        queue.push(item)
    assert queue.pop_if((-1,)) is None
    found = [queue.pop_if((0,)) for _ in range(sum(a == 0 for a, _ in items[:200]))]
    for item in items[200:]:
        queue.push(item)
    for key in range(20):
        while item := queue.pop_if((key,)):
            found.append(item)
    assert Counter(found) == Counter(items) and queue.pop_if(()) is None


@pytest.mark.parametrize("shard", [2, 1000])
def test_beginnings_match_a_plain_trie(spark, monkeypatch, shard):
    monkeypatch.setattr(prefix_trie, "SHARD", shard)
    draw, talks = random.Random(4), {}
    for i in range(60):
        talks[i] = [(draw.choice(("user", "bot")), draw.choice(("hello", "yes", "né"))) for _ in range(draw.randrange(6))]
    talks |= {100 + i: [("user", "the same question")] * 3 for i in range(20)} | {9000: [("", "")], 9001: [("", "")]}
    rows = [(i, turn, *said) for i, turns in talks.items() for turn, said in enumerate(turns) if i < 9000]
    rows += [(9000, None, None, None), (9001, 5, "", None)]
    turns = spark.createDataFrame([(*row, 1) for row in draw.sample(rows, len(rows))], "conv_id long, turn long, role string, text string, depth int")
    members = defaultdict(list)
    for i, said in talks.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(i)
    below = lambda node: [other for other in members if other[: len(node)] == node]
    want = set()
    for node, own in members.items():
        ends = ",".join(str(i) for i in sorted(own) if len(talks[i]) == len(node))
        leaves = [x for x in below(node) if len(below(x)) == 1]
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in below(node) if x)
        children = sum(len(x) == len(node) + 1 for x in below(node))
        parent = min(members[node[:-1]]) if node else None
        want.add((min(own), len(node), parent, len(own), children, len(leaves), saved, sha256(ends.encode()).hexdigest()))
    conversations = spark.createDataFrame([(i,) for i in talks], "conv_id long")
    assert {*map(tuple, prefix_trie.shared_beginnings(turns, conversations).collect())} == want
    assert prefix_trie.shared_beginnings(turns.limit(0), conversations.limit(0)).count() == 0


def edits(word, letters="abcdeé"):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}
    return found - {word}


def test_variants_match_brute_force(documents):
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdeé", k=draw.randint(4, 7))) for _ in range(60)]
    vocabulary += [draw.choice(sorted(edits(word))) for word in vocabulary for _ in range(3)]
    texts = [" ".join(draw.choices(vocabulary, weights=[1 + i % 17 for i in range(len(vocabulary))], k=200)) for _ in range(20)]
    texts = [None, "", "abcde-ABCDE_abcde1Éabcd Éabcd,Éabcd 日本語", *texts, texts[0]]
    lower = {c: c + 32 for c in range(65, 91)}
    counts = Counter(word for text in texts for word in "".join(c if c.isalpha() and ord(c) < 256 else " " for c in text or "").translate(lower).split())
    words = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    near = {word: [x for x in words if word in edits(x, "abcdeéÉ")] for word in words}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-words[x], x), default=None)
        if best and words[best] >= 2 * words[word]:
            forms[word] = best
    want = set()
    for word, n in words.items():
        root = word
        while root in forms:
            root = forms[root]
        want.add((word, forms.get(word), root, n, len(near[word]), words.get(forms.get(word))))
    found = spelling.spelling_variants(documents(list(enumerate(texts)), extra="word"))
    assert {*map(tuple, found.collect())} == want and forms
    assert spelling.spelling_variants(documents([])).count() == 0
