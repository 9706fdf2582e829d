"""Every piece has a place, sequences have no gaps, and ids equal those of the tokenizer."""

import os
import random
import struct
import zlib
from collections import Counter

from tokenizers import Tokenizer

from changelane.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check_places(rows, capacity):
    """rows: (sequence, offset, length); returns the number of sequences."""
    sequences = {}
    for sequence, offset, length in rows:
        sequences.setdefault(sequence, []).append((offset, length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def best_fit(counts, capacity):
    """Sequences needed when pieces are placed one by one, longest first, where they fit most tightly."""
    gaps = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fitting = [g for g in gaps if g >= length]
            if fitting:
                gaps.remove(min(fitting))
            gaps.append((min(fitting) if fitting else capacity) - length)
    return len(gaps)


def test_plans_are_gapless_and_as_tight_as_piecewise_best_fit():
    rng = random.Random(1)
    for capacity in (7, 30, 100):
        for _ in range(60):
            counts = {length: rng.randint(1, 40) for length in rng.sample(range(1, capacity + 1), rng.randint(1, min(capacity, 12)))}
            runs = packing.plan(counts, capacity)
            ranks = {length: [] for length in counts}
            rows = []
            for length, first, n, sequence, offset in runs:
                ranks[length] += range(first, first + n)
                rows += [(sequence + i, offset, length) for i in range(n)]
            assert {k: sorted(v) for k, v in ranks.items()} == {k: list(range(n)) for k, n in counts.items()}
            used = check_places(rows, capacity)
            assert used == best_fit(counts, capacity)


def test_large_pieces_share_a_sequence_with_one_other_at_most():
    runs, gaps, opened = packing.match_large({90: 2, 60: 3, 45: 3, 40: 4, 34: 1, 33: 9}, 100)
    places = [(sequence + i, offset, length) for length, _, n, sequence, offset in runs for i in range(n)]
    assert len(places) == 13 and check_places(places, 100) == opened == 8
    assert sum(n for of_gap in gaps for _, n in of_gap) == opened
    assert max(Counter(sequence for sequence, _, _ in places).values()) == 2


def test_words_are_encoded_as_within_a_text():
    rng = random.Random(3)
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.encode_special_tokens = True
    parts = ["İ", "TÜRKİYE", "GAZETESİ", "e\u0301", "\u0307", "É", "Σ", "ß", "'s", "'", "don't", ".", "...", "!?", "9", "½", "日本", "a", "B", "\xa0", "\u2003", "\r", "\x1c", " ", " ", "ǅ", "ª", "\ufb01", "|", "#"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 8))) for _ in range(3000)]
    known = packing._Words(PATH)
    for text in texts:
        ids = known.encoded(text)
        assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_documents(spark):
    rng = random.Random(2)
    texts = [None, "", " \n ", "It's é-É ΑΣ Σ x <|endoftext|> naïve 12ab!? don't 日本", "\tTab x\x1cy İ é"]
    texts += [" ".join(rng.choices("Red green blue, don't 4x4 naïve.".split(), k=rng.randint(1, 90))) for _ in range(80)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "x", 1), (6, texts[6], 1)], "doc_id long, text string, length int")
    rows = packing.pack_documents(docs, PATH, capacity=32).collect()
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.encode_special_tokens = True
    want = []
    for r in docs.collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 32)):
            part = ids[start : start + 32]
            want.append((str(r.doc_id), piece, start, len(part), zlib.crc32(struct.pack(f"<{len(part)}I", *part))))
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in rows) == sorted(want)
    check_places([(r.sequence_id, r.offset, r.length) for r in rows], 32)
    assert packing.pack_documents(docs.where("false"), PATH).count() == 0
