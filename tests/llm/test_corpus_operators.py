"""Corpus operators against brute force, exact round trips and held-out accuracy, on small tables with odd rows."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starmart.llm import exact_dedup, language, licenses, mixing, nearest, packing, simhash, token_counts, toxicity, warc
from starmart.operators.components import connected_components

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# The extra columns have names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, fingerprint int, size int, keep_id string, recipe int"


def sentence(rng: random.Random, n: int, letters: str = "abcdefghij") -> str:
    """Made-up words."""
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(4)
    base = [sentence(rng, n) for n in (1, 2, 3, 5, 40, 300)]
    texts = [None, "", "  \n", *base, *base, base[4].upper(), base[4].replace(" ", "\n\t"), base[5] + " end", base[5] + " tail x"]
    texts += ["a" * 30_000, sentence(rng, 20_000), "don't  I'll\n\n x'S 12,5 é́ 日本 <|endoftext|>!", *[base[5]] * 20]
    return [(i, t, "en", [None, "b", "a", ""][i % 4], 1, 2, "x", 3) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_exact_duplicates_match_grouping_of_whole_texts(docs, rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    want = {
        (d, min(g)[1], len(g), d == min(g)[1], hashlib.sha256(bare.encode()).hexdigest()) for bare, g in groups.items() for _, d in g
    }
    assert set(map(tuple, exact_dedup.exact_duplicates(docs).collect())) == want


def test_chunks_put_together_are_the_text(spark):
    text = ("Some words. Another sentence! " * 40 + "z" * 20_000).replace(" ", "")
    found = spark.createDataFrame([(text,)], "t string").select(exact_dedup.chunks(F.col("t")).alias("c")).first().c
    assert "".join(found) == text
    assert max(map(len, found)) <= exact_dedup.CHUNK_CHARS
    assert len(found) > 3


@pytest.mark.parametrize("first, last", [("a", "z"), ("а", "я"), ("ا", "ي"), ("一", "鿿"), ("क", "ह"), ("あ", "ん")])
def test_an_inserted_letter_leaves_most_chunks_alike(spark, first, last):
    rng = random.Random(1)
    text = "".join(chr(rng.randint(ord(first), ord(last))) for _ in range(30_000))
    texts = spark.createDataFrame([(text,), (text[:50] + first + text[50:],)], "t string")
    one, other = (r.c for r in texts.select(exact_dedup.chunks(F.col("t")).alias("c")).collect())
    assert "".join(one).encode("latin-1").decode() == text
    assert len(one) > 20
    assert len(set(one) - set(other)) <= 5


def test_exact_duplicates_take_text_ids(spark):
    rows = [("b", "x y"), ("a", "xy"), ("c", "x y"), (None, "x  y"), ("d", None)]
    found = exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert {(r.doc_id, r.keep_id, r.group_size) for r in found} == {*((i, "b", 4) for i in ("a", "b", "c", None)), ("d", "d", 1)}


def test_near_duplicates_match_all_pairs(docs, rows):
    prints = {}
    for doc_id, text, *_ in rows:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {d: d for d in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
    found = simhash.near_duplicates(docs).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in found} == {(d, f"{p:016x}", group[d]) for d, p in prints.items()}


def test_fingerprints_link_through_others(spark):
    chain = [0, 0b11, 0b1111, 0b111111, 0b1111 << 56]
    distinct = spark.createDataFrame([(i, p) for i, p in enumerate(chain)], "rep long, fingerprint long")
    found = connected_components(simhash.fingerprint_links(distinct), "rep", "hub").collect()
    assert sorted(map(tuple, found)) == [(1, 0), (2, 0), (3, 0)]


@pytest.mark.parametrize("max_bits, crowd", [(0, 64), (2, 64), (2, 1), (4, 3)])
def test_segment_tables_find_every_link(spark, max_bits, crowd):
    rng = random.Random(max_bits + crowd)
    prints = [rng.getrandbits(64) for _ in range(12)]
    while len(prints) < 300:
        changed = rng.choice(prints)
        for bit in rng.sample(range(64), rng.randint(1, 4)):
            changed ^= 1 << bit
        prints = list(dict.fromkeys([*prints, changed]))
    group = list(range(len(prints)))
    for _ in prints:
        before = list(group)
        for i, p in enumerate(prints):
            group[i] = min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= max_bits)
        if group == before:
            break
    signed = [(i, p - (p >> 63 << 64)) for i, p in enumerate(prints)]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "rep long, fingerprint long"), max_bits, crowd)
    found = dict(map(tuple, connected_components(links, "rep", "hub").collect()))
    assert [found.get(i, i) for i in range(len(prints))] == group


def test_token_counts_match_the_library(docs, rows):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(TOKENIZER)
    want = {}
    for doc_id, text, *_ in rows:
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        want[doc_id] = (len((text or "").encode()), n, n > 1024)
    assert {r.doc_id: tuple(r)[1:] for r in token_counts.token_counts(docs, TOKENIZER).collect()} == want


def test_mix_reaches_targets_with_whole_documents(docs, rows):
    found = mixing.mix_plan(docs).collect()
    assert {r.doc_id: r.size for r in found} == {d: len((t or "").encode().split()) for d, t, *_ in rows}
    total = sum(r.size for r in found)
    sources = defaultdict(list)
    for r in found:
        assert r.taken == r.copies * r.size
        assert 0 <= r.copies <= mixing.MOST_COPIES
        sources[r.source].append(r)
    assert abs(sum(g[0].target for g in sources.values()) - total) < 1e-6 * total
    for group in sources.values():
        assert sum(r.size for r in group) == group[0].source_size
        assert group[0].target <= 3 * group[0].source_size + 1e-6
    assert sorted(map(tuple, mixing.mix_plan(docs.repartition(5)).collect()), key=str) == sorted(map(tuple, found), key=str)


def shared_words(sizes: dict, weights=(1, 2, 3), most: int = 3) -> dict:
    """Targets found by filling all sources at the same pace until the words are used up."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    low, high = 0.0, 1e12
    for _ in range(200):
        pace = (low + high) / 2
        filled = sum(min(most * sizes[s], pace * weight[s]) for s in sizes)
        low, high = (pace, high) if filled < sum(sizes.values()) else (low, pace)
    return {s: min(most * sizes[s], low * weight[s]) for s in sizes}


@pytest.mark.parametrize("seed", [0, 1])
def test_sources_come_nearest_to_independent_targets(spark, seed):
    rng = random.Random(seed)
    counts = {None: 10, "": 12, "b": 300, "a": 9, "é": 700, "z": 1, "none": 3}
    lengths = [(s, 0 if s == "none" else rng.choice([3, 10, 30, 100, 900])) for s, n in counts.items() for _ in range(n)]
    rows = [(i, " ".join(["w"] * n), s) for i, (s, n) in enumerate(lengths)]
    found = mixing.mix_plan(spark.createDataFrame(rows, "doc_id long, text string, source string"), seed).collect()
    sizes = defaultdict(int)
    for source, n in lengths:
        sizes[source] += n
    for source, target in shared_words(sizes).items():
        own = [r for r in found if r.source == source]
        assert abs(own[0].target - target) < 1e-3
        left = [r.size for r in own if r.size and r.copies <= target // sizes[source]]
        assert abs(sum(r.taken for r in own) - target) <= min(left, default=0) / 2 + 1e-3
        assert max(r.copies for r in own) <= 3


def test_longer_documents_are_drawn_more_often(spark):
    rows = [(i, "w " * (10 if i % 2 else 40), "ab"[i % 1000 >= 500]) for i in range(4000)]
    found = mixing.mix_plan(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    shares = {n: np.mean([r.copies for r in found if r.size == n and r.source == "a"]) for n in (10, 40)}
    assert shares[40] > 2 * shares[10] > 0


def test_packing_is_an_exact_round_trip(docs, rows):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(TOKENIZER)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, TOKENIZER).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc_id, text, *_ in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
        assert sum(r.length for r in own).bit_count() == 1


def test_hilbert_neighbours_touch():
    side = np.arange(8)
    cells = np.stack(np.meshgrid(side, side, side), -1).reshape(-1, 3)
    ordered = cells[np.argsort(packing.hilbert_key(cells))]
    assert (np.abs(np.diff(ordered, axis=0)).sum(axis=1) == 1).all()


def test_nearest_neighbours_recall(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in v], 1) for i, v in enumerate(rng.standard_normal((900, 16)).astype(np.float32))]
    vectors += [(i, vectors[100][1], 1) for i in range(900, 960)]
    good = dict((i, np.array(v)) for i, v, _ in vectors)
    odd = [(1000, None, 1), (1100, [0.0] * 16, 1), (1200, [float("nan")] * 16, 1), (1300, [1.0, None] * 8, 1), (1400, [1.0], 1)]
    table = spark.createDataFrame([*vectors, vectors[200], *odd], "vec_id long, embedding array<float>, rank int")
    found = defaultdict(dict)
    for r in nearest.nearest_neighbours(table, every=20, k=10).collect():
        found[r.query_id][r["rank"]] = (r.vec_id, r.score)
    assert set(found) == {i for i in good if i % 20 == 0}
    hits = 0
    for query, own in found.items():
        near = sorted((float(np.sqrt(((v - good[query]) ** 2).sum())), i) for i, v in good.items() if i != query)[:10]
        hits += len({i for _, i in near} & {i for i, _ in own.values()})
        assert [own[k] for k in sorted(own)] == sorted(own.values(), key=lambda x: (x[1], x[0]))
        assert len(own) == 10
    assert hits >= 9 * len(found)


def test_neighbours_are_found_across_cells_without_reading_all(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CELL_ROWS", 500)
    rng = np.random.default_rng(4)
    centres = 2 * rng.standard_normal((40, 32))
    vectors = centres[rng.integers(0, 40, 6000)] + rng.standard_normal((6000, 32))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>").repartition(4)
    found, shares = defaultdict(set), {}
    for r in nearest.nearest_neighbours(table, every=50, k=10).collect():
        found[r.query_id].add(r.vec_id)
        shares[r.query_id] = r.compared
    hits = 0
    for query, own in found.items():
        away = np.square(vectors - vectors[query]).sum(axis=1)
        hits += len(own & set(np.argsort(away)[1:11].tolist()))
    assert len(found) == 120
    assert hits >= 0.9 * 10 * len(found)
    assert np.mean(list(shares.values())) < 0.3


def test_points_lie_within_the_borders_of_their_cells():
    points = np.random.default_rng(6).standard_normal((3000, nearest.DIMENSIONS))
    cells = nearest.Cells(points[:400], 37)
    own = cells.of(points)
    assert len(set(own.tolist())) == len(cells.low) == 37
    assert ((points >= cells.low[own]) & (points < cells.high[own])).all()


def test_toxic_words_are_learned(spark):
    rng = random.Random(8)
    # "vilk" and "grob" are made-up insults.
    texts = [sentence(rng, 30) + (f" {rng.choice(['vilk', 'Grob!'])} " + sentence(rng, 20) if i % 5 == 0 else "") for i in range(1500)]
    docs = spark.createDataFrame([(*r, 1, 1) for r in [*enumerate(texts), (-1, None), (-2, "")]], "doc_id long, text string, label int, toxic int")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(1000)] + [(5000, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity_model(docs, labels)
    found = {r.doc_id: r for r in toxicity.toxicity(docs, model).collect()}
    right = sum(found[i].predicted == (i % 5 == 0) for i in range(1000, 1500))
    assert right >= 490
    assert found[-1].score == found[-2].score < 0.5
    nothing = toxicity.fit_toxicity_model(docs, labels.where("false"))
    assert {r.score for r in toxicity.toxicity(docs, nothing).collect()} == {0.5}
    assert toxicity.toxicity(docs.where("false"), model).count() == 0


def test_languages_are_told_apart(spark, empty):
    rng = random.Random(9)
    alphabets = {"ab": "aaabbcde", "uv": "uuvwxeaz"}
    rows = [(i, sentence(rng, 30, alphabets[k]), k) for i, k in enumerate(["ab", "uv"] * 300)]
    rows += [(900, None, "ab"), (901, "12 !?", "uv"), (902, "", None), (903, "жзи клм ноп рст " * 40, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language_model(docs.where("doc_id % 3 != 1"))
    found = {r.doc_id: r for r in language.identify(docs, model).collect()}
    held = [(i, lang) for i, _, lang in rows[:600] if i % 3 == 1]
    assert sum(found[i].lang_pred == lang and found[i].accepted for i, lang in held) >= 0.98 * len(held)
    assert {found[i].lang_pred for i in (900, 901, 902)} == {"und"}
    assert all(0 <= r.score <= 1 for r in found.values())
    kept = {r.doc_id for r in language.in_known_languages(docs, model).collect()}
    assert not kept & {900, 901, 902, 903}
    unknown = language.identify(docs, language.fit_language_model(empty)).collect()
    assert {r.lang_pred for r in unknown} == {"und"}


def test_unknown_language_of_the_same_script_is_rejected(spark):
    rng = random.Random(5)
    alphabets = {"ab": "aaabbcde", "uv": "uuvwxeaz", "mixed": "aabbcdezz"}
    rows = [(i, sentence(rng, 60, alphabets[k]), k) for i, k in enumerate(["ab", "uv", "mixed"] * 400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    # One label in twenty is wrong on purpose.
    wrong = F.when(F.col("doc_id") % 20 != 0, F.col("lang")).when(F.col("lang") == "ab", "uv").otherwise("ab")
    model = language.fit_language_model(docs.where("lang != 'mixed'").withColumn("lang", wrong))
    kept = {r["lang"]: r["count"] for r in language.in_known_languages(docs, model).groupBy("lang").count().collect()}
    assert kept["ab"] == kept["uv"] == 400
    assert kept.get("mixed", 0) <= 8


def test_archives_are_read_back_as_written(spark, scratch_dir):
    large = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 80
    pages = [(1, "http://a/ b", large), (2, None, large), (3, "http://c", large), (4, "", None), (5, "http://e", "x"), (6, "http://f", "x"), (3, "http://c", large)]
    table = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, digest int")
    warc.write_archives(table, f"{scratch_dir}/archives")
    found = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload) for r in warc.read_archives(spark, f"{scratch_dir}/archives").collect()]
    want = []
    for page, _, html in pages:
        data = (html or "").encode()
        again = page in (1, 2)
        want.append((page, len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", 3 if again else None, None if again else html or ""))
    assert sorted(found, key=str) == sorted(want, key=str)


def test_archive_dates_are_universal_and_repeated_ids_keep_their_payloads(spark, scratch_dir):
    large = "<p>a</p>" * 200
    pages = spark.createDataFrame([(1, "http://a", large), (1, "http://a", "other"), (2, "http://b", large)], "page_id long, url string, html string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        warc.write_archives(pages, f"{scratch_dir}/archives")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    dates = re.findall(r"WARC-Date: (\S+)Z", "\n".join(r.value for r in spark.read.text(f"{scratch_dir}/archives").collect()))
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    assert len(dates) == 3
    assert all(abs(now - dt.datetime.fromisoformat(d)) < dt.timedelta(minutes=10) for d in dates)
    found = {(r.page_id, r.record_type, r.payload) for r in warc.read_archives(spark, f"{scratch_dir}/archives").collect()}
    assert found == {(1, "revisit", None), (1, "response", "other"), (2, "response", large)}
    warc.write_archives(pages.where("false"), f"{scratch_dir}/none")
    assert warc.read_archives(spark, f"{scratch_dir}/none").count() == 0


def test_licence_notices_are_found_in_place(spark):
    rng = random.Random(3)
    rows, want = [], set()
    for i, (name, notice) in enumerate(licenses.NOTICES * 3):
        rows.append((i, f"{sentence(rng, i * 7)}.\n{notice.upper() if i % 2 else notice}.\n{sentence(rng, 50)}"))
        want.add((i, name))
    rows += [(900, None), (901, ""), (902, "all rights of the reserved seats"), (903, sentence(rng, 3000)), (904, "All rights reserved"), rows[0]]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} >= want | {(904, "proprietary")}
    assert not {r.doc_id for r in found} & {900, 901, 902, 903}
    assert len(found) == len({(r.doc_id, r.license) for r in found})


def test_long_notices_tell_how_many_words_precede_them(spark):
    rng = random.Random(2)
    name, notice = next(n for n in licenses.NOTICES if n[0].startswith("Apache"))
    texts = [f"{sentence(rng, n)} {notice} {sentence(rng, 9)}".strip() for n in range(60)]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).where(F.col("license") == name).collect()
    assert {r.doc_id: r.first_word for r in found} == {n: n for n in range(60)}


def test_short_notices_are_found_within_sentences(spark):
    texts = ["Copyright 2024 Acme Ltd, all rights reserved.", "All rights reserved worldwide", "small rights reserved", "All rights\nreserved"]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license, r.first_word) for r in found} == {(0, "proprietary", 4), (1, "proprietary", 0), (3, "proprietary", 0)}


def test_notices_of_one_shingle_are_found_between_any_neighbours(spark):
    rng = random.Random(6)
    notices = [(f"n{i}", " ".join(f"w{rng.getrandbits(40)}" for _ in range(5))) for i in range(60)]
    rows = [(i, f"{sentence(rng, 20)} {notice} {sentence(rng, 20)}") for i, (_, notice) in enumerate(notices)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), notices).collect()
    assert len({r.doc_id for r in found}) == 60


def test_neighbouring_licences_are_told_apart(spark):
    rows = [(i, f"Before it. {notice}. After it.") for i, (_, notice) in enumerate(licenses.NOTICES)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(i, name) for i, (name, _) in enumerate(licenses.NOTICES)}
    assert {"GPL-2.0", "GPL-2.0-or-later", "LGPL-2.1-or-later", "AGPL-3.0-or-later", "ISC"} <= {r.license for r in found}


@pytest.mark.parametrize("operator", [
    exact_dedup.exact_duplicates, simhash.near_duplicates, mixing.mix_plan, licenses.scan_licenses,
    lambda d: token_counts.token_counts(d, TOKENIZER), lambda d: packing.pack(d, TOKENIZER),
    lambda d: nearest.nearest_neighbours(d.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding"))),
])
def test_empty_tables_give_empty_results(operator, empty):
    assert operator(empty).count() == 0
