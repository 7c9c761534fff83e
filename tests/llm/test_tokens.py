"""Token operators against plain uses of the tokenizers' own libraries. All texts are made up for the tests."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marketframe.llm import alignment, bpe, packing

SCHEMA = "doc_id long, text string, ids string, _text string"
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = [None, "", " ", "a", "  a  b ", "x <|endoftext|> y", "x  <|endoftext|>  y<|endoftext|>", "<|endoftext|", "\n \n b\t c", "it's  we'll",
       "a b 　c", "ｆｕｌｌ é é 日本語 한글 🙂 🙂🙂", "▁a ▁", "\u0000 \u0001", "12345 6,7.8", "x" * 3000, "long words " * 3000]


def texts(count=120):
    rng = random.Random(4)
    words = ["the", "The", "of", "naïve", "straße", "…", "don't", "<s>", "co-op", "привет"] + ["".join(rng.choices("abcdeés", k=7)) for _ in range(200)]
    return ODD + [rng.choice([" ", "  ", "\n"]).join(rng.choices(words, k=rng.randrange(60))) for _ in range(count)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts())] + [(3, "a", "clash", "clash")] * 2 + [(None, "no id", "clash", "clash")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.mark.parametrize("words", [0, 40, 100_000])
def test_ids_and_texts_equal_the_tokenizer(docs, words):
    tokenizer = Tokenizer.from_file(BYTES)
    table = bpe.word_table(docs, BYTES, words=words)
    tokens = bpe.decode(bpe.encode(docs, BYTES, table=table), BYTES)
    want = Counter()
    for r in docs.collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids
        want[r.doc_id, tuple(ids), tokenizer.decode(ids, skip_special_tokens=False)] += 1
    assert Counter((r.doc_id, tuple(r.ids), r.text) for r in tokens.collect()) == want


def test_packed_pieces_hold_all_ids(docs):
    tokenizer, texts_of = Tokenizer.from_file(BYTES), defaultdict(Counter)
    for r in docs.collect():
        texts_of[r.doc_id][tuple(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + (packing.END_ID,)] += 1
    pieces = packing.pack(docs, BYTES, 64).collect()
    filled = sorted((p.sequence_id, p.offset, p.length) for p in pieces)
    assert all(a[1] + a[2] == (b[1] if a[0] == b[0] else 64) for a, b in zip(filled, filled[1:], strict=False))
    assert all(p.ids_crc32 == zlib.crc32(p.ids) and p.length == len(p.ids) // 4 for p in pieces)
    once = [p for p in pieces if texts_of[p.doc_id].total() == 1]
    for i, found in texts_of.items():
        if found.total() == 1:
            own = sorted((p.start, bytes(p.ids)) for p in once if p.doc_id == i)
            assert tuple(np.frombuffer(b"".join(x for _, x in own), "<u4").tolist()) in found


def overlaps(sizes_a, sizes_b):
    """Positions of all tokens of two sides that share a byte, by comparing each with each."""
    ends_a, ends_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
    return [(i, j) for i, (n, p) in enumerate(zip(sizes_a, ends_a, strict=True)) for j, (m, q) in enumerate(zip(sizes_b, ends_b, strict=True))
            if p - n < q and q - m < p], [e for e in ends_a if e in set(ends_b)], ends_a, ends_b


@pytest.mark.parametrize("table_pairs", [0, 30, 100_000])
def test_alignment_equals_all_overlaps(spark, docs, monkeypatch, table_pairs):
    monkeypatch.setattr(alignment, "RUN_PAIRS", 500)
    tokenizer, model = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    tokenizer.encode_special_tokens = True
    pieces_a = bpe.piece_bytes(tokenizer)
    short = docs.where("length(text) < 1000 or text is null")
    found, count = [], Counter()
    for r in short.collect():
        text = " " + r.text if r.text else ""
        a, b = tokenizer.encode(text, add_special_tokens=False).ids, model.encode(r.text or "")
        names = [model.id_to_piece(i) for i in b]
        bytes_b = [bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(b, names, strict=True)]
        if b"".join(bytes_b) != text.encode():
            a, b, bytes_b = [], [], []
        links, cuts, ends_a, ends_b = overlaps([len(pieces_a[i]) for i in a], [len(x) for x in bytes_b])
        groups = []
        for low, high in zip([0, *cuts], cuts, strict=False):
            groups.append("|".join(",".join(str(i) for i, e in zip(ids, ends, strict=True) if low < e <= high) for ids, ends in ((a, ends_a), (b, ends_b))))
        pairs = [(a[i], b[j]) for i, j in links]
        count.update(set(pairs))
        found.append((r.doc_id, len(a), len(b), len(cuts), pairs, ";".join(groups)))
    most = defaultdict(int)
    for (i, _), n in count.items():
        most[i] = max(most[i], n)
    want = Counter((i, n, m, g, len(pairs), sum(count[p] == most[p[0]] for p in pairs), sum(count[p] for p in pairs), groups)
                   for i, n, m, g, pairs, groups in found)
    got = alignment.count_links(alignment.align_tokens(short, BYTES, PIECES), table_pairs)
    assert Counter((r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in got.collect()) == want


def test_empty_tables(docs):
    none = docs.where("false")
    assert bpe.decode(bpe.encode(none, BYTES), BYTES).count() == 0
    assert alignment.count_links(alignment.align_tokens(none, BYTES, PIECES)).count() == 0
    assert packing.pack(none, BYTES).count() == 0
