"""The corpus operators against brute-force versions on small made-up rows."""

import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pytest

from marketframe.llm import exact_dedup, fingerprints, jaccard, language, mixing, packing, personal, quality, repeats, warc

WORD = re.compile(r"[^ \t-\r]+")
SCHEMA = "doc_id long, text string, lang string, source string, kept string"


def rows_of(texts):
    return [(i, t, None, f"s{i % 3}" if i % 7 else None, "clash") for i, t in enumerate(texts)]


def varied(rng, count=160):
    """Variants of a few texts: copies, edits, cuts, odd blanks, nothing at all."""
    base = [[rng.choice("abcdefghijkl") for _ in range(n)] for n in (12, 40, 90)]
    texts = [None, "", " \t ", "A", "a b", "é ü", "x" * 3000]
    while len(texts) < count:
        words = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 2, 5])):
            words[rng.randrange(len(words))] = str(rng.randrange(10 ** 6))
        texts.append(rng.choice([" ", "  ", "\n"]).join(words[rng.choice([0, 0, 4]):]))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows_of(varied(random.Random(3))), SCHEMA).repartition(4).cache()


def test_near_duplicates_equal_all_pairs(docs):
    sets = {}
    for r in docs.collect():
        words = WORD.findall((r.text or "").lower())
        sets[r.doc_id] = {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(docs, 3, 80).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}
    assert jaccard.drop_near_duplicates(docs, 3, 80).columns == docs.columns


def without_repeats(rows):
    """Words, removed words and kept text of each document, from a scan of all windows."""
    seen, out = set(), {}
    for r in sorted(rows, key=lambda r: r.doc_id):
        words = WORD.findall(r.text or "")
        keep = [True] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            if window in seen:
                keep[at:at + 20] = [False] * 20
            seen.add(window)
        out[r.doc_id] = (len(words), keep.count(False), " ".join(w for w, k in zip(words, keep, strict=True) if k))
    return out


def test_repeated_passages_equal_a_scan_of_all_windows(docs, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_OCCURRENCES", 10)
    assert {r[0]: tuple(r[1:]) for r in repeats.remove_repeats(docs).collect()} == without_repeats(docs.collect())


def test_common_passages_never_meet_in_one_shard(spark, monkeypatch):
    """A line and a passage in every text, and a first text of which each other one has a piece."""
    rng = random.Random(8)

    def words(n):
        return [str(rng.randrange(10 ** 9)) for _ in range(n)]

    line, passage, first = words(12), words(30), words(4000)
    texts = [first] + [words(25) + line + words(25) + passage + words(25) + first[i * 10:i * 10 + 25] for i in range(390)]
    rows = spark.createDataFrame(rows_of([" ".join(t) for t in texts]), SCHEMA).repartition(4)
    sizes, through = [], repeats._through_automata

    def measured(stretches):
        sizes.extend(r["count"] for r in stretches.groupBy("home", "spread", "salt").count().collect())
        return through(stretches)

    monkeypatch.setattr(repeats, "_through_automata", measured)
    monkeypatch.setattr(repeats, "SHARD_OCCURRENCES", 20)
    monkeypatch.setattr(repeats, "SHARD_TOTAL", 100, raising=False)
    assert {r[0]: tuple(r[1:]) for r in repeats.remove_repeats(rows).collect()} == without_repeats(rows.collect())
    assert max(sizes) < 130


def test_exact_copies(docs):
    groups = {}
    for r in docs.collect():
        groups.setdefault(re.sub(r"[ \t-\r]+", " ", r.text or ""), []).append(r.doc_id)
    want = {i: (min(ids), len(ids), i == min(ids)) for ids in groups.values() for i in ids}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.copy_groups(docs).collect()} == want
    left = exact_dedup.drop_copies(docs.unionByName(docs))
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(map(min, groups.values()))


def test_mix_meets_targets_and_reruns_agree(docs):
    source = {r.doc_id: r.source for r in docs.collect()}
    rows = mixing.mix_plan(docs).collect()
    assert sorted(rows) == sorted(mixing.mix_plan(docs.repartition(3)).collect())
    assert sum({source[r.doc_id]: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    for name in set(source.values()):
        own = [r for r in rows if source[r.doc_id] == name]
        assert own[0].target <= 2 * own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r["size"] for r in own) / 2
    mixed = mixing.mix_sources(docs).groupBy("doc_id").count().collect()
    assert {r.doc_id: r["count"] for r in mixed if r.doc_id > 2} == {r.doc_id: r.taken // r["size"] for r in rows if r.taken}


def test_packing_round_trip(docs):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack(docs, path, length=64).collect()
    row = [np.frombuffer(p.ids, "<u4") for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset))]
    places = [p.sequence_id * 64 + p.offset for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset))]
    assert places == np.cumsum([0, *map(len, row)])[:-1].tolist()
    assert all(p.ids_crc32 == zlib.crc32(p.ids) and p.offset + p.length <= 64 for p in pieces)
    plain = Tokenizer.from_file(path)
    for r in docs.collect():
        own = sorted((p.start, bytes(p.ids)) for p in pieces if p.doc_id == r.doc_id)
        ids = np.frombuffer(b"".join(ids for _, ids in own), "<u4").tolist()
        assert ids == plain.encode(r.text or "", add_special_tokens=False).ids + [packing.END_ID]


def test_personal_data_patterns():
    rng = random.Random(5)
    # Made-up fragments of addresses and numbers, put together at random.
    parts = [*"ab19@@..--+ ()é%", "12", "0001", "@a.b", "+49 ", "1.2.3", "4111 1111 1111 1111"]

    def digits(match):
        return re.sub("[^0-9]", "", match[0])

    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(30)))
        want = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        want += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if max(map(int, m[0].split("."))) < 256]
        want += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([ -]?[0-9])+", text)
                 if 12 <= len(digits(m)) <= 19 and sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits(m)[::-1])) % 10 == 0]
        want += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]
        assert personal.base_spans(text) == sorted(want)


def test_personal_data_in_looser_formats(spark):
    rng = random.Random(6)

    def number(n):
        return "".join(rng.choice("123456789") for _ in range(n))

    def card(right=True):
        digits = "4" + number(14)
        check = next(c for c in "0123456789" if personal._luhn(digits + c) == right)
        return digits + check

    def words():
        return " ".join(rng.choice(("we", "met", "at", "noon", "the", "list", "of", "goods", "on")) for _ in range(6))

    # All addresses and numbers are made up for the test.
    strict = [" ".join([words(), f"ann.{number(2)}@mail.example.com", words(), f"+1 (2{number(2)}) 555-{number(4)}", words(), card(), words(),
                        f"10.{rng.randrange(256)}.{rng.randrange(256)}.7", words(), card(right=False), words(), f"2024-10-{number(2)} 12:{number(2)}:00", words()])
              for _ in range(500)]
    model = personal.train(spark.createDataFrame(rows_of(strict), SCHEMA))
    loose = {"email": "jane.12 at example dot com", "phone": "258-555-9170", "card": "4111.1111.1111.1111", "ip": "10. 20. 30. 7"}
    texts = [f"we met at noon {body} on the list" for body in loose.values()]
    texts += [f"we met at noon {body} on the list" for body in (card(right=False), "2024-10-12 12:34:00", "at the list. Goods")]
    found = personal.find_personal_data(spark.createDataFrame(rows_of(texts), SCHEMA), model).orderBy("doc_id").collect()
    assert not any(r.base_spans for r in found)
    assert [[(s.kind, t[s.start:s.end]) for s in r.spans] for r, t in zip(found, texts, strict=True)] == [[kv] for kv in loose.items()] + [[]] * 3


def test_fingerprints(docs):
    found = fingerprints.add_fingerprints(docs, fingerprints.window_rarity(docs), compare={"same": ("fingerprint", "fingerprint")}).collect()
    by_text = {}
    for r in found:
        assert r.same == 1.0
        assert by_text.setdefault(r.text or "", r.fingerprint) == r.fingerprint
    rng, rank = random.Random(1), np.arange(256)
    texts = [" ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 9))) for _ in range(900)) for _ in range(2)]
    import pyarrow as pa
    one, other, edited = fingerprints.fingerprints(pa.array([*texts, texts[0][:4000] + texts[1][4000:5000]]), rank)
    assert fingerprints.likeness(one, edited) > 0.5 > 0.2 > fingerprints.likeness(one, other)


def test_archives_round_trip(spark, scratch):
    pages = [(i, f"http://example.test/{i}", t) for i, t in enumerate(varied(random.Random(4)))]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), f"{scratch}/warc")
    last = {t or "": i for i, _, t in pages}
    got = {r.page_id: r for r in warc.read_archives(spark, f"{scratch}/warc").collect()}
    assert sorted(got) == [i for i, _, _ in pages]
    for i, url, text in pages:
        r, first = got[i], last[text or ""]
        assert (r.url, r.payload_bytes, r.payload_digest) == (url, len((text or "").encode()), warc.payload_digest((text or "").encode()))
        assert (r.record_type, r.refers_to) == (("response", None) if first == i else ("revisit", first))
        assert r.payload == (None if first != i else (text or "").encode())


def test_classifiers_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").select("doc_id", "quality")
    seen, held = docs.where("doc_id % 4 != 0"), docs.where("doc_id % 4 = 0")
    found = language.predict_languages(held, language.train(seen)).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.95
    scored = quality.score_quality(held, quality.train(seen.join(labels, "doc_id", "left"))).join(labels, "doc_id").collect()
    assert np.mean([(r.quality_score >= 0.3) == (r.quality == 1) for r in scored]) > 0.9


def test_empty_tables(docs):
    none = docs.where("false")
    assert jaccard.near_duplicates(none).count() == repeats.remove_repeats(none).count() == exact_dedup.copy_groups(none).count() == 0
    assert mixing.mix_plan(none).count() == language.predict_languages(none, language.train(none)).count() == 0
    assert quality.score_quality(none, quality.train(none.withColumnRenamed("lang", "quality"))).count() == 0
    assert personal.find_personal_data(none, personal.train(none)).count() == 0


def test_spans_that_meet_others_are_found_by_one_sweep():
    rng = random.Random(9)
    for _ in range(200):
        spans = [(a, 0, a + rng.randrange(1, 9)) for a in rng.choices(range(60), k=rng.randrange(8))]
        covered = personal.Covered(spans)
        for start in range(60):
            span = (start, 1, start + rng.randrange(1, 6))
            assert covered.meets(span) == any(span[0] < s[2] and s[0] < span[2] for s in spans)


def test_texts_full_of_addresses_take_no_quadratic_time():
    """A made-up text of 100,000 addresses; comparing all pairs would take minutes."""
    text = " ".join(f"10.{i % 250}.{i % 99}.7" for i in range(100_000))
    base = personal.base_spans(text)
    assert len(base) == 100_000 and not personal._apart(text, base)


def test_sketches_tell_similar_texts_from_those_with_three_quarters_in_common(spark):
    fields = ["n", *(f"s{k}" for k in range(jaccard.SKETCH))]

    def trait(shingles):
        return (len(shingles), *jaccard._fold(jaccard._sketch(shingles), jaccard.SKETCH * 8).view(np.int64).tolist())

    rows = []
    for seed in range(50):
        shingles = np.random.default_rng(seed).integers(0, 1 << 63, 460, np.uint64)
        rows += [(shared, trait(shingles[:400]), trait(shingles[400 - shared:800 - shared])) for shared in (356, 340)]
    of = "struct<" + ", ".join(f"{name}: long" for name in fields) + ">"
    pairs = spark.createDataFrame(rows, f"shared int, x {of}, y {of}").where(jaccard._close(80))
    assert [r.shared for r in pairs.collect()] == [356] * 50


def test_sketches_of_texts_are_not_broadcast(spark, monkeypatch):
    words = [[f"{k}-{i}" for i in range(n)] for k, n in enumerate((1000, 1500, 60, 60))]
    texts = [*words, words[0] + ["more"] * 60, words[1][:1450], words[2] + ["end"], words[0][:500] + words[1][:600]]
    docs = spark.createDataFrame(rows_of([" ".join(t) for t in texts]), SCHEMA)
    sent, if_small = [], jaccard.if_small
    monkeypatch.setattr(jaccard, "if_small", lambda side, *more: sent.append(side.columns) or if_small(side, *more))
    got = {r.doc_id: r.component_id for r in jaccard.near_duplicates(docs, 3, 90).collect()}
    assert got == {0: 0, 1: 1, 2: 2, 3: 3, 4: 0, 5: 1, 6: 2, 7: 7}
    assert sent and not {"sketch", "trait"} & {c for columns in sent for c in columns}


def test_broadcast_lists_of_texts_are_measured_by_their_memory(docs, monkeypatch):
    measured, if_small = [], jaccard.if_small
    monkeypatch.setattr(jaccard, "if_small", lambda side, *values: measured.append(len(values) == 1) or if_small(side, *values))
    assert 0 < jaccard.drop_near_duplicates(docs, 3, 80).count() < docs.count()
    assert measured and all(measured)
