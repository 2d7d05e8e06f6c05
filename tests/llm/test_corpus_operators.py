"""The corpus operators against plain Python versions, on texts made up for the tests."""

import hashlib
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from tillcast.llm import bpe, fingerprints, language_id, licenses, line_dedup, mixing, quality, simhash, token_lengths, url_filter
from tillcast.llm.components import connected_components

ODD_TEXTS = [None, "", " \n\t", "a", "Ünï çödé", "no\x00end \x1c x\x85y", "x" * 3000, "one two\r\none two\n\none two", "日本語 テキスト 👍🏽", "a<|endoftext|> b"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def prose(seed, words, vocabulary=("the", "of", "river", "and", "stone", "to", "in", "a", "bridge", "walks")):
    return " ".join(random.Random(seed).choices(vocabulary, k=words))


def repeated_by_hand(words):
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    return len({j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)})


def test_quality_counts_match_a_plain_version(documents):
    texts = [*ODD_TEXTS, prose(1, 300), "a b c d e f " * 9, "x#*$ y%&|\nx#*$ y%&|\n z"]
    docs = documents(list(enumerate(texts)), extra="n_words")
    found = {row.doc_id: row for row in quality.quality_measures(docs).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        lines = [x for x in (text or "").split("\n") if x.encode().split()]
        want = (
            len(words),
            sum(len(w.decode()) for w in words),
            sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)),
            repeated_by_hand(words),
        )
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (len(words) < 10 or 100 * want[-1] > 20 * len(words))
        assert not (row.base_failed and row.kept)


def test_quality_keeps_prose_and_rejects_symbols_tables_and_shouting(documents):
    plain = """Most of the villages along the river were built in the years after the great flood. Their houses stand on low
        hills, and from the road a traveller sees only roofs and a few chimneys. In winter the water rises to the garden walls,
        so people keep a boat behind the kitchen and think nothing of it. A bridge was planned for the market town, but it is
        still a drawing on the wall of the council office. Farmers take the ferry, which is slow, and talk with each other
        about prices, the weather and the schools. That is how news travels here: by noon it has reached the other bank."""
    junk = " ".join(f"{w}%%%& {w}{w}$$$#" for w in map(str, range(100)))
    shouting = " ".join(f"WORD{chr(65 + i % 26)}{chr(65 + i // 26)}!!" for i in range(100))
    kept = quality.keep_good_documents(documents([(1, plain), (2, junk), (3, shouting), (4, None)]))
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert [row.doc_id for row in kept.collect()] == [1]


def test_licenses_match_brute_force(documents):
    def pairs(text):
        words = "".join(c.lower() if c.isalnum() else " " for c in text).split()
        return list(zip(words, words[1:]))

    def dice(a, b):
        return 2 * len({*a} & {*b}) / (len({*a}) + len({*b}))

    notice = dict((n, t) for n, t in licenses.TEMPLATES if n == "GPL-3.0")["GPL-3.0"]
    texts = [*ODD_TEXTS, "Intro.\nreleased under the MIT license\nmore", notice, "\n".join(notice.split(". ")), notice.replace("program", "tool"), "the license of the river"]
    found = {(r.doc_id, r.license): r.dice for r in licenses.scan_licenses(documents([*enumerate(texts), (11, texts[11])])).collect()}
    want = defaultdict(float)
    templates = [(name, pairs(template)) for name, template in licenses.TEMPLATES]
    for i, text in enumerate(texts):
        whole = pairs(text or "")
        places = [[(name, dice(pairs(part), t)) for name, t in templates] for part in {*(text or "").split("\n"), text or ""}]
        places += [[(name, dice(whole[at : at + len(t)], t)) for name, t in templates if pair in t] for at, pair in enumerate(whole)]
        for scores in places:
            best = max((score for _, score in scores), default=0)
            for name, score in scores:
                if score == best >= licenses.MIN_DICE:
                    want[i, name] = max(want[i, name], score)
    assert found == pytest.approx(dict(want)) and len(found) >= 4


def test_licenses_within_lines_and_of_related_notices(documents):
    gpl = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."
    texts = {
        "Copyright 2024 Acme Inc. All rights reserved.": {"all-rights-reserved"},
        f"{prose(1, 200)} Released under the MIT License. {prose(2, 200)}": {"MIT"},
        f"above\n{gpl[:90]}\n{gpl[90:]}\nbelow": {"GPL-2.0"},
        "This work is licensed under the GNU General Public License, version 2.": {"GPL-2.0"},
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": {"CC-BY-SA-4.0"},
        f"{prose(3, 50)}\nThis Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.": {"MPL-2.0"},
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.": {"ISC"},
        "// This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/": {"EPL-2.0"},
        f"{prose(4, 20)} This is free and unencumbered software released into the public domain. {prose(5, 20)}": {"Unlicense"},
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:": {"Zlib"},
        "To the extent possible under law, the authors have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide.": {"CC0-1.0"},
        "See: this work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License. Thanks.": {"CC-BY-NC-4.0"},
    }
    found = defaultdict(set)
    for row in licenses.scan_licenses(documents(list(enumerate(texts)))).collect():
        found[row.doc_id].add(row.license)
    assert dict(found) == dict(enumerate(texts.values()))


def test_urls_follow_rules_then_the_classifier(spark):
    urls = {
        "http://A.NET/x": ("a.net", "/x", "net/", "block"),
        "https://m.example.net/en/1?q": ("m.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.com/de/#x": ("example.com", "/de/", "example.com/de/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://x.org/fr/": ("x.org", "/fr/", "org/fr/", "allow"),
        "http://a.net?x=/": ("a.net", "", None, None),
        "best-casino.com/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://bets-casino-online.example.com/en/3": ("bets-casino-online.example.com", "/en/3", None, "block"),
        "http://wiki-news.example.com/en/3": ("wiki-news.example.com", "/en/3", None, "allow"),
    }
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(urls)], "page_id long, url string, host string")
    for row in url_filter.judge_urls(pages).collect():
        want = list(urls.values())[row.page_id]
        assert (row.host, row.path, row.rule) == want[:3]
        assert want[3] in (row.verdict, None)


def test_urls_outside_the_training_list(spark):
    # Invented addresses that had no part in the choice of the training addresses.
    ordinary = """library.example/books/12 www.piano-lessons.example/en/3 m.train-times.example/de/77 mountain-huts.example/fr/5 chemistry.example/notes
        blog.sailing.example/en/210 pottery.example/es/9 town-council.example/minutes birdwatching.example/en/55 www.bicycle-repair.example/how-to""".split()
    unwanted = """super-casino.example/en/12 www.poker-night-bets.example/play free-casino-spins.example/de/4 adult-web-cams.example/live
        viagra-online.example/en/3 m.betting-win.example/odds spam-seo-links.example/1 xxx-porn.example/fr/8 fast-payday-loans.example/en/2""".split()
    pages = spark.createDataFrame([(i, f"http://{url}") for i, url in enumerate(ordinary + unwanted)], "page_id long, url string")
    verdicts = [row.verdict for row in sorted(url_filter.judge_urls(pages).collect())]
    wrong = sum(v != url_filter.ALLOW for v in verdicts[: len(ordinary)]) + sum(v != url_filter.BLOCK for v in verdicts[len(ordinary) :])
    assert wrong <= 1


def test_mixing_reaches_target_shares_and_repeats_itself(documents):
    rows = [(i, "x" * 50, "en", "large") for i in range(3000)] + [(i, "x" * 50, "en", "small") for i in range(3000, 3300)] + [(9000, None, None, None)]
    docs = documents(rows, extra="copy")
    mixed = mixing.mix_sources(docs, {"large": 1, "small": 1})
    sources = Counter(row.doc.source for row in mixed.collect())
    assert sources["large"] == pytest.approx(1650, rel=0.1) and sources["small"] == pytest.approx(1650, rel=0.1)
    assert mixed.collect() == mixing.mix_sources(docs.repartition(7), {"large": 1, "small": 1}).collect()
    ids = [row.doc.doc_id for row in mixed.collect()]
    assert ids != sorted(ids)
    assert mixing.mix_sources(documents([])).count() == 0


def test_poisson_distribution_is_inverted(spark):
    sums = spark.range(1).select(mixing.distribution(mixing.F.lit(2.5)).alias("s")).first().s
    assert sums[:12] == pytest.approx([math.exp(-2.5) * sum(2.5**j / math.factorial(j) for j in range(k + 1)) for k in range(12)])


def test_bpe_equals_the_library_and_decodes(documents):
    vocabulary = bpe.read_vocabulary()
    library, draw = Tokenizer.from_str(vocabulary.decode()), random.Random(3)
    texts = ODD_TEXTS + ["".join(draw.choices("ab  c\n.'sé1²", k=draw.randint(0, 200))) for _ in range(200)]
    docs = documents(list(enumerate(texts)))
    for row in docs.select("doc_id", bpe.encode("text", vocabulary).alias("ids")).select("*", bpe.decode("ids", vocabulary).alias("back")).collect():
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert row.back == text
    both = docs.select("doc_id", bpe.round_trip("text", vocabulary).alias("coded")).select("doc_id", "coded.*")
    assert both.exceptAll(docs.select("doc_id", bpe.encode("text", vocabulary).alias("ids")).select("*", bpe.decode("ids", vocabulary))).isEmpty()

def test_both_segment_trees_merge_alike():
    encoder, draw = bpe.ByteBpe(bpe.read_vocabulary()), random.Random(4)
    for _ in range(200):
        word = bytes(draw.choices(b"aehinrst o", k=draw.randint(1, 64)))
        assert [encoder.merge_alone(word)] == encoder.merge_together([word])


def test_token_totals_at_every_limit(documents):
    vocabulary = bpe.read_vocabulary()
    texts = [None, "", *(prose(i, i) for i in (1, 5, 5, 40, 200))]
    histogram = token_lengths.length_histogram(documents(list(enumerate(texts))), vocabulary)
    lengths = [len(x) // 4 for x in bpe.load(vocabulary).encode(texts)]
    for row in token_lengths.context_totals(histogram).collect():
        assert row.truncated_tokens == sum(min(n, row.n_tokens) for n in lengths)
        assert row.share_within == pytest.approx(sum(n <= row.n_tokens for n in lengths) / len(lengths))
    assert histogram.agg(token_lengths.truncated_tokens(histogram, 7)).first()[0] == sum(min(n, 7) for n in lengths)


def test_simhash_groups_match_all_pairs(documents):
    draw, texts = random.Random(5), list(ODD_TEXTS)
    for seed in range(40):
        words = prose(seed, 400, [f"w{i}" for i in range(500)]).split()
        for _ in range(4):
            copy = list(words)
            copy[draw.randrange(400)] = "changed"
            texts.append(" ".join(copy))

    def by_hand(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [by_hand(text) for text in texts]
    group = list(range(len(texts)))
    for _ in group:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    rows = simhash.near_duplicates(documents(list(enumerate(texts)), extra="fingerprint"), 3, 2).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {i: (f"{p:016x}", group[i]) for i, p in enumerate(prints)}
    kept = simhash.keep_one_of_each(documents(list(enumerate(texts))), 3, 2)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group)) and len(set(group)) < len(texts) - 20


def test_components_of_chains_and_stars(spark):
    chain, star = [(i, i + 1) for i in range(100, 160)], [(7, i) for i in range(200, 260)]
    links = spark.createDataFrame([*chain, *star, (5, 5), (None, 3), (259, 260)], "a long, b long")
    found = dict(map(tuple, connected_components(links, "a", "b").collect()))
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 261)]}


def test_frequent_lines_are_dropped_everywhere(documents):
    texts = [*ODD_TEXTS, *(f"own line {i}\n  Shared LINE \t\n\nshared by few {i % 8}" for i in range(24)), "Shared line", "shared line\nshared line"]
    rows = list(enumerate(texts))
    keys = [[x.strip(" \t\n\v\f\r").translate({c: c + 32 for c in range(65, 91)}) for x in (t or "").split("\n")] for t in texts]
    counts = Counter(key for own in keys for key in set(own))
    found = {r.doc_id: r for r in line_dedup.drop_frequent_lines(documents(rows, extra="dropped"), 1, 10).collect()}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line, key in zip(lines, keys[i]) if not key or counts[key] < 10]
        assert (found[i].n_lines, found[i].n_dropped, found[i].kept_text) == (len(lines), len(lines) - len(kept), "\n".join(kept))
    assert len(found) == len(texts) and found[len(texts) - 1].n_dropped == 2
    cleaned = line_dedup.clean_documents(documents(rows), 1, 10)
    assert all(r.n_chars == len(r.text) for r in cleaned.collect())


def test_prefix_hashes_find_common_extensions():
    draw = random.Random(6)
    for _ in range(300):
        a, b = ("".join(draw.choices("ab", k=draw.randint(0, 40))) for _ in range(2))
        i, j = draw.randint(0, len(a)), draw.randint(0, len(b))
        want = len(os.path.commonprefix([a[i:], b[j:]]))
        assert fingerprints.PrefixHashes(a).common_extension(i, fingerprints.PrefixHashes(b), j) == want


def test_next_documents_wrap_around(documents):
    rows = [(3 * i - 50, f"text {i}") for i in range(100)]
    found = {r.doc_id: r for r in fingerprints.with_next_document(documents(rows[::-1], extra="range")).collect()}
    for (i, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        assert (found[i].text, found[i].next_text) == (text, following)
        assert found[i].next_fingerprint == fingerprints.fingerprint_text(following)
    assert fingerprints.with_next_document(documents([])).count() == 0
    assert [r.next_text for r in fingerprints.with_next_document(documents([(1, None)])).collect()] == [""]


def test_likeness_of_texts():
    of = lambda a, b: fingerprints.likeness_of(fingerprints.fingerprint_text(a), fingerprints.fingerprint_text(b))
    text = prose(7, 500)
    assert of(text, text) == of("", None) == 1 and of("", text) == 0
    assert 0.35 < of(text, text[: len(text) // 2] + "#" * (len(text) // 2)) < 0.6
    assert of(text, text[:900] + "#" + text[900:]) > 0.7 and of(text, "#" + prose(8, 500) + "#") < 0.05
    assert of("aaaa", "aaaaa") < 1


def test_likeness_sees_what_agrees_between_edits():
    of = lambda a, b: fingerprints.likeness_of(fingerprints.fingerprint_text(a), fingerprints.fingerprint_text(b))
    text = prose(9, 1000)
    tenth = len(text) // 10
    assert of("<" + text + ">", "[" + text + "]") > 0.9
    assert of(text, text[:tenth] + "#" + text[tenth:-tenth] + "#" + text[-tenth:]) > 0.8
    assert of(text, prose(10, 500) + text[: len(text) // 2] + prose(11, 500)) == pytest.approx(1 / 3, abs=0.14)


def test_languages_are_told_apart(documents):
    words = {"en": ("the", "and", "with", "water", "house"), "de": ("und", "der", "mit", "wasser", "haus"), "fr": ("et", "le", "avec", "eau", "maison")}
    rows = [(i, prose(i, 12, words[lang]), lang, "s") for i, lang in enumerate(list(words) * 30)]
    model = language_id.fit_languages(documents(rows), language_id.read_vocabulary())
    asked = [(i, prose(1000 + i, 8, words[lang]), None, None) for i, lang in enumerate(list(words) * 5)]
    odd = [(100, None, None, None), (101, "12 .. 3", None, None), (102, "x" * 5000, None, None)]
    docs = documents(asked + odd).select("doc_id", language_id.language("text", model).alias("found"))
    found = {r.doc_id: r.found for r in docs.collect()}
    assert [found[i].lang for i in range(15)] == list(words) * 5
    assert all(0 <= x.score <= 1 for x in found.values()) and found[100].lang == found[101].lang == "und" != found[102].lang
    nothing = language_id.fit_languages(documents([]), language_id.read_vocabulary())
    assert documents(asked).select(language_id.language("text", nothing).alias("x")).first().x.lang == "und"


def test_word_scores_sum_all_segmentations(documents):
    model = language_id.fit_languages(documents([(1, "the thing is there", "en", "s")]), language_id.read_vocabulary())
    scorer, vocabulary = language_id.load(model), language_id.load_vocabulary(model.vocabulary)
    for word in ("thing", "été,", "日本", "x" * 50):
        text, sums = language_id.WORD_START + word, [1.0]
        for end in range(1, len(text) + 1):
            total = 0.0
            for start in range(max(0, end - scorer.longest), end):
                piece = vocabulary.piece_to_id(text[start:end])
                known = vocabulary.id_to_piece(piece) == text[start:end]
                total += sums[start] * (scorer.probabilities[piece, 0] if known else language_id.UNKNOWN * (end - start == 1))
            sums.append(total)
        assert scorer.score_words([word, "other"])[0, 0] == pytest.approx(math.log(sums[-1]))


def test_copies_of_a_text_teach_a_language_once(documents):
    rows = [(i, prose(i, 12), "en", "s") for i in range(20)]
    copies = [(100 + i, rows[0][1], "en", "s") for i in range(300)]
    once, often = (language_id.fit_languages(documents(x), language_id.read_vocabulary(), 20) for x in (rows, rows + copies))
    assert once == often
