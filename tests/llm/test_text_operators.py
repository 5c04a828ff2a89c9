"""Worked examples and brute-force comparisons of the text operators, on small texts made up for the tests."""

import os
import random

import numpy as np
import pytest

from gridsite.llm import (
    language_model,
    languages,
    licenses,
    near_duplicates,
    packing,
    quality,
    sentence_pieces,
    sharding,
    spot_signatures,
    token_counts,
)

VOCABULARIES = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, lang string, source string, kept int, n_tokens int"

ODD = [None, "", " \n\t ", "one", "...", "a  b\n\nc <|endoftext|> d", "it's 12.5% off", "x" * 3000, "day " * 5000]


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=4)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [*ODD, "one", *(words(i, 80) for i in range(12))]
    base = words(100, 200).split()
    texts += [" ".join(base), " ".join(base), " ".join([*base[:100], "changed", *base[101:]])]
    return spark.createDataFrame([(i, t, "en", None if i % 5 == 0 else "host", 7, 7) for i, t in enumerate(texts)], SCHEMA)


def rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def encoder(name):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(VOCABULARIES, name))


def test_token_counts_equal_the_library(docs):
    library = encoder("byte_bpe_50k.json")
    found = rows(token_counts.count_tokens(docs, os.path.join(VOCABULARIES, "byte_bpe_50k.json")))
    for r in docs.collect():
        assert found[r.doc_id].n_tokens == len(library.encode(r.text or "", add_special_tokens=False).ids)


def test_packing_places_every_token_once_without_gaps(docs):
    library = encoder("word_bpe_49k.json")
    pieces = packing.pack_documents(docs, os.path.join(VOCABULARIES, "word_bpe_49k.json"), capacity=512).collect()
    total = {}
    for p in pieces:
        total[p.doc_id] = total.get(p.doc_id, 0) + p.length
    assert total == {r.doc_id: len(library.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs.collect()}
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512
    assert len(sequences) <= -(-sum(total.values()) // 512) + 1


def test_crossover_keeps_every_piece():
    counts = {700: 5, 400: 9, 300: 7, 120: 11, 1: 40}
    chance = random.Random(3)
    a, b = (packing.Solution(1000, packing.best_fit(counts, 1000, chance)) for _ in range(2))
    packed = {}
    for pattern, times in packing.crossover(a, b, counts, chance).bins:
        assert sum(length * n for length, n in pattern) <= 1000
        for length, n in pattern:
            packed[length] = packed.get(length, 0) + n * times
    assert packed == counts


def test_pieces_decode_to_the_text(docs):
    found = rows(sentence_pieces.encode_pieces(docs, os.path.join(VOCABULARIES, "piece_bpe_32k.model")))
    assert len(found) == docs.count() and all(r.restored for r in found.values())
    assert found[0].n_pieces == found[1].n_pieces == 0


def brute_force_groups(docs):
    """Shingle set and smallest linked id of every document, from comparing all pairs."""
    sets = {}
    for r in docs.collect():
        w = (r.text or "").lower().split()
        sets[r.doc_id] = set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} if w else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return sets, group


def test_near_duplicates_equal_brute_force(docs):
    sets, group = brute_force_groups(docs)
    found = rows(near_duplicates.group_near_duplicates(docs))
    assert {i: r.component_id for i, r in found.items()} == group
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group.values()))


def test_near_duplicates_around_the_limit(spark, monkeypatch):
    """Edited copies of one text, many of them just too different from all others, dealt into several blocks."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 60_000)
    draw, base, texts = random.Random(5), words(7, 120).split(), []
    for i in range(150):
        copy = list(base)
        for at in draw.sample(range(120), draw.choice([1, 3, 5, 7, 9])):
            copy[at] = f"edit{i}x{at}"
        texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    _, group = brute_force_groups(docs)
    assert 10 < len(set(group.values())) < 140
    found = rows(near_duplicates.group_near_duplicates(docs))
    assert {i: r.component_id for i, r in found.items()} == group


def test_repeated_windows_and_boilerplate(spark):
    text = "a b c x a b c\nfoot\nfoot"
    report = rows(quality.quality_report(spark.createDataFrame([(1, text, "h"), (2, None, None)], "doc_id long, text string, source string")))
    assert (report[1].n_words, report[1].n_repeat_words, report[1].n_dup_lines) == (9, 6, 1)
    assert report[2].base_failed and report[2].n_words == 0
    menu = words(7, 60)
    pages = [(i, f"{menu}\n{words(i, 5 if i < 30 else 90)}", "h") for i in range(60)]
    kept = rows(quality.quality_report(spark.createDataFrame(pages, "doc_id long, text string, source string")))
    assert [kept[i].kept for i in range(60)] == [i >= 30 for i in range(60)]


def test_boilerplate_limit_holds_for_large_hosts_and_spares_near_copies(spark):
    menu, story = words(7, 60), [words(1000 + i, 20) for i in range(8)]
    pages = [(i, f"{menu}\n{menu[::-1]}\n{words(i, 45)}" if i < 30 else words(i, 90), "h") for i in range(400)]
    for i in range(400, 460):  # one story, a word of it changed in each copy
        lines = list(story)
        lines[i % 8] += f" edit{i}"
        pages.append((i, "\n".join(lines), "h"))
    kept = rows(quality.quality_report(spark.createDataFrame(pages, "doc_id long, text string, source string")))
    assert [i for i in range(460) if not kept[i].kept] == list(range(30))


def test_kept_documents_lose_their_boilerplate_lines(spark):
    own = [words(i, 90) for i in range(30)]
    pages = [(i, f"Home | About\n{text}\n\nhome |  about\nend {i}", "h", i * 2) for i, text in enumerate(own)]
    pages.append((30, f"Home | About\n{words(30, 90)}", "other", 60))
    df = spark.createDataFrame(pages, "doc_id long, text string, source string, extra int")
    kept = quality.keep_good_documents(df)
    assert kept.columns == df.columns
    found = {r.doc_id: (r.text, r.extra) for r in kept.collect()}
    assert found == {i: (f"{text}\n\nend {i}", i * 2) for i, text in enumerate(own)} | {30: (pages[30][1], 60)}


def test_license_phrases_and_edited_notice(spark):
    notice = next(iter(licenses.NOTICES)).replace("any person", "every person")
    texts = [(1, "See CC BY-NC, the Apache License; apache\nlicense"), (2, notice.upper()), (3, None), (4, "license apache")]
    found = rows(licenses.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")))
    assert (found[1].n_base, found[1].first_word, found[1].last_word, found[1].base_labels) == (3, 1, 7, "apache,cc-by")
    assert (found[2].n_base, found[2].labels) == (0, "mit")
    assert (found[3].n_words, found[3].labels, found[4].n_base) == (0, "", 0)
    common = [(5, "We protect all rights of children, copy this work and use it"), (6, "All rights reserved."), *[(7, "MIT license, mit")] * 3]
    scan = licenses.scan_licenses(spark.createDataFrame(common, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.labels, r.n_base) for r in scan) == [(5, "", 0), (6, "all-rights-reserved", 0), *[(7, "mit", 1)] * 3]


def test_languages_of_plain_and_mixed_texts(spark):
    kinds = {"aa": "tara mana kala rata", "bb": "shoo pluck drift brunt"}
    draw = random.Random(5)
    made = [(i, " ".join(draw.choices(kinds[k].split(), k=40)), k) for i, k in enumerate(["aa", "bb"] * 20)]
    train = spark.createDataFrame(made, "doc_id long, text string, lang string")
    mixed = " ".join(draw.choices(kinds["aa"].split(), k=60) + draw.choices(kinds["bb"].split(), k=30))
    new = spark.createDataFrame([(1, "mana kala tara"), (2, mixed), (3, None), (4, "12 !?")], "doc_id long, text string")
    found = rows(languages.identify_languages(new, languages.fit_languages(train)))
    assert [found[i].lang_pred for i in range(1, 5)] == ["aa", "aa", "und", "und"]
    assert found[2].languages == "aa,bb" and abs(found[2].score - 2 / 3) < 0.05


def test_shards_get_even_shares_and_few_rows_move():
    names = [f"s{i}" for i in range(10)]
    before, after = sharding.fill_slots(names, 5003), sharding.fill_slots(names[:-1], 5003)
    assert max(before.count(i) for i in range(10)) - min(before.count(i) for i in range(10)) <= 1
    assert sum(a != b for a, b in zip(before, after) if a != 9) < 0.2 * 5003


def test_fingerprints_survive_edits(docs):
    found = rows(spot_signatures.fingerprint_stability(docs))
    assert len(found) == docs.count()
    assert found[22].fingerprint == found[23].fingerprint and found[22].near_next == 1.0
    sets = spot_signatures.fingerprint_documents(docs).select(docs["doc_id"].alias("id"), "found")
    pairs = {(r.a, r.b) for r in spot_signatures.similar_pairs(sets, 0.8).collect()}
    assert (22, 24) in pairs and not any(10 <= a < 22 for a, _ in pairs)


def test_network_scores_held_out_texts_above_word_frequencies(spark):
    draw = random.Random(9)
    kinds = [words(1, 60).split(), words(2, 60).split()]
    made = [(i, " ".join(draw.choices(kinds[i % 2], k=120))) for i in range(300)]
    docs = spark.createDataFrame([*made, (300, None)], "doc_id long, text string")
    found = rows(language_model.score_documents(docs, docs.where("doc_id < 250")))
    late = [found[i] for i in range(250, 300)]
    assert sum(r.score for r in late) > sum(r.base_score for r in late)
    assert found[300].n_tokens == 1 and found[0].n_known == 121
    untrained = rows(language_model.score_documents(docs.where("doc_id > 297"), docs.limit(0)))
    assert len(untrained) == 3 and untrained[299].n_known == 0


def test_word_chances_add_up_to_one():
    """Over all frequent words and the two classes without any, after some training on made-up classes."""
    draw = np.random.default_rng(1)
    counts, in_topic = np.array([90, 40, 30, 9, 5, 1]), draw.integers(0, 30, (6, language_model.TOPICS))
    classes, shares = language_model.group_words(counts, in_topic, 0)
    network = language_model.GatedNetwork(np.bincount(classes, weights=counts, minlength=50))
    places = draw.integers(0, 6, 4000)
    network.train(classes[places], places, shares, classes[0])
    h = draw.normal(size=(1, language_model.HIDDEN)).astype(np.float32)
    of_class = network.predict(h, shares[:1])[0][0]
    within = np.array([network.predict(h, shares[i : i + 1])[2].sum() for i in range(6)])
    for c in np.unique(classes):
        assert abs(within[classes == c].sum() - 1) < 1e-4
    assert abs(of_class.sum() - 1) < 1e-4


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    path = os.path.join(VOCABULARIES, "word_bpe_49k.json")
    for made in (
        packing.pack_documents(none, path),
        token_counts.count_tokens(none, path),
        near_duplicates.group_near_duplicates(none),
        quality.quality_report(none),
        licenses.scan_licenses(none),
        spot_signatures.fingerprint_stability(none),
        languages.identify_languages(none, languages.fit_languages(none)),
        language_model.score_documents(none, none),
        sentence_pieces.encode_pieces(none, os.path.join(VOCABULARIES, "piece_bpe_32k.model")),
        sharding.assign_shards(none, ["a"]),
    ):
        assert made.count() == 0


def test_word_look_up_equals_binary_search():
    """Whatever the number of known words, and for hashes before the first and after the last."""
    draw = np.random.default_rng(2)
    every = np.unique(draw.integers(0, 2**64, 5000, dtype=np.uint64))
    asked = np.concatenate([every, draw.integers(0, 2**64, 5000, dtype=np.uint64), np.array([0, 2**64 - 1], np.uint64)])
    for words in (every[:1], every[:6], every[1000:1400], every):
        model = language_model.LanguageModel(words, np.ones(len(words)), 1, 1)
        at, known = model.look_up(asked)
        assert (at == np.minimum(np.searchsorted(words, asked), len(words) - 1)).all()
        assert (known == np.isin(asked, words)).all()
