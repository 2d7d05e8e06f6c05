"""The corpus jobs, whole, against plain versions of what they return. All texts are made up for the tests."""

import math
import random
import struct
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
import xxhash
from tokenizers import Tokenizer

from tillcast.llm import bpe, jobs

WORDS = {"en": "the river and a stone bridge with old walls", "de": "der Fluss und eine Brücke mit alten Mauern", "fr": "le fleuve et un vieux pont avec des murs"}
SHARED = ["  Read More ", "\tread more", "READ MORE\x0b"]


@pytest.fixture(scope="module")
def texts():
    draw, found = random.Random(8), {}
    for i in range(90):
        lang = (*WORDS,)[i % 3]
        lines = [" ".join(draw.choices(WORDS[lang].split(), k=draw.randint(1, 30))) for _ in range(draw.randint(1, 6))]
        lines += [SHARED[i % 3]] * (i < 10) + ["in nine documents"] * (i < 9) + ["", " \t"] * (i % 4 == 0)
        draw.shuffle(lines)
        found[3 * i] = ("\n".join(lines), lang, "large" if i % 5 else "small")
    found |= {500: (None, None, None), 501: ("", "en", "small"), 502: ("\n\n", "en", "small"), 503: ("é" * 150_000, "fr", "large")}
    found |= {504: ("日本語  👍🏽\r\n<|endoftext|>", None, "large"), 505: found[0], 506: found[0]}
    return found


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rows = [(i, *row, len(row[0] or ""), "other") for i, row in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, fingerprint string")
    docs.repartition(5).write.parquet(f"{path}/documents.parquet")
    return str(path)


def sha(data):
    return sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def by_id(df):
    rows = {row.doc_id: row for row in df.collect()}
    assert len(rows) == df.count()
    return rows


def test_encoded_digests(spark, texts, folder):
    library, found = Tokenizer.from_str(bpe.read_vocabulary().decode()), by_id(jobs.encode_documents(spark, folder))
    assert found.keys() == texts.keys()
    for i, (text, *_) in texts.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (found[i].n_tokens, found[i].ids_sha256, found[i].decoded_sha256) == (len(ids), sha(struct.pack(f"<{len(ids)}I", *ids)), sha(decoded))


def test_lines_of_ten_documents_go(spark, texts, folder):
    white, lower = " \t\n\x0b\x0c\r", {c: c + 32 for c in range(65, 91)}
    key = lambda line: line.strip(white).translate(lower)
    counts = Counter(k for text, *_ in texts.values() for k in {key(line) for line in (text or "").split("\n")})
    assert counts["read more"] >= 10
    found = by_id(jobs.drop_shared_lines(spark, folder))
    for i, (text, *_) in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if not key(line) or counts[key(line)] < 10]
        assert (found[i].n_lines, found[i].n_dropped, found[i].kept_sha256) == (len(lines), len(lines) - len(kept), sha("\n".join(kept)))


def test_edited_texts(spark, texts, folder):
    found, order = by_id(jobs.fingerprint_edits(spark, folder)), sorted(texts)
    for i, following in zip(order, [*order[1:], order[0]]):
        text, after = texts[i][0] or "", texts[following][0] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), sha(edited))
        assert (found[i].near_edited == 1) == (edited == text) and (found[i].near_next == 1) == (after == text)
        assert 0 <= found[i].near_edited <= 1 and (found[i].fingerprint == found[following].fingerprint) == (text == after)


def test_languages_learn_from_three_quarters(spark, texts, folder):
    found = by_id(jobs.identify_languages(spark, folder))
    right = []
    for i, (text, lang, _) in texts.items():
        row = found[i]
        assert row.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= row.score <= 1
        assert (row.lang_pred == "und") == (not any(c.isalpha() for c in text or ""))
        right += [row.lang_pred == lang] if row.held_out and i < 500 else []
    assert len(right) > 10 and sum(right) >= 0.9 * len(right)


def test_every_documents_copies(spark, texts, folder):
    chained = lambda data, seed: xxhash.xxh64_intdigest(data, seed)
    sizes = Counter()
    for text, _, source in texts.values():
        sizes[source] += len(text or "")
    weights = {source: math.sqrt(size) for source, size in sizes.items()}
    want = {}
    for i, (_, _, source) in texts.items():
        rate = weights[source] * sizes.total() / sum(weights.values()) / sizes[source] if sizes[source] else 1.0
        drawn_by = chained(struct.pack("<q", i), chained(struct.pack("<i", 17), 42))
        draws, count = max(1, math.ceil(rate / 32)), 0
        for k in range(1, draws + 1):
            unit, mean = (chained(struct.pack("<i", k), chained(struct.pack("<Q", drawn_by), 42)) >> 11) / 2**53, rate / draws
            p = reached = math.exp(-mean)
            n = 0
            while reached <= unit:
                n += 1
                p *= mean / n
                reached += p
            count += n
        want[i] = count
    found = jobs.mix_document_sources(spark, folder).collect()
    assert Counter(row.doc_id for row in found) == Counter(want) and all(row.text == texts[row.doc_id][0] for row in found)
    assert all({row.copy for row in found if row.doc_id == i} == {*range(1, n + 1)} for i, n in want.items())


def test_packed_pieces(spark, texts, folder):
    library, pieces, sequences = Tokenizer.from_str(bpe.read_vocabulary().decode()), defaultdict(list), defaultdict(list)
    for row in jobs.pack_documents(spark, folder).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    assert pieces.keys() == texts.keys()
    for i, (text, *_) in texts.items():
        ids, at = [*library.encode(text or "", add_special_tokens=False).ids, 0], 0
        for row in sorted(pieces[i], key=lambda row: row.start):
            own = ids[at : at + row.length]
            assert (row.start, row.doc_tokens, row.ids_crc32) == (at, len(ids), zlib.crc32(struct.pack(f"<{len(own)}I", *own)))
            at += row.length
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at and length > 0
            at += length
        assert at <= 1024


def test_fingerprints_and_groups(spark, texts, folder):
    lower, prints = {c: c + 32 for c in range(65, 91)}, {}
    for i, (text, *_) in texts.items():
        words = (text or "").translate(lower).replace("\n", " ")
        words = [word for word in words.translate({c: 32 for c in range(9, 14)}).split(" ") if word]
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 3]), 42) for k in range(max(len(words) - 2, min(len(words), 1)))]
        prints[i] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    group = {i: i for i in sorted(texts)}
    changed = True
    while changed:
        changed = False
        for a in group:
            least = min(group[b] for b in group if (prints[a] ^ prints[b]).bit_count() <= 2)
            changed |= least < group[a]
            group[a] = least
    found = by_id(jobs.group_near_duplicates(spark, folder))
    assert {i: (row.fingerprint, row.component_id) for i, row in found.items()} == {i: (f"{prints[i]:016x}", group[i]) for i in texts}
