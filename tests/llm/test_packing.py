"""Packed sequences against the tokenizers library and the limits, on small invented texts."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopsnap.llm.packing import Limits, Packer, WordEncoder, pack_examples
from shopsnap.llm.words import slices

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["", None, " \t\n", "it's we'LL 12,5 <|endoftext|>", "É é ́x\x0b\x0cǅ ΣΑΣ İ", "a b　c d\x1ce", "x" * 5000, "no. " * 30_000]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def _pieces(rows):
    """Ids by text and by sequence, put together from pieces that must follow one another."""
    texts, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0 and r.start == len(texts.setdefault(r.doc_id, []))
        texts[r.doc_id] += ids
    assert all(len(texts[r.doc_id]) == r.doc_tokens for r in rows)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sum(x.length for x in sequences.setdefault(r.sequence_id, []))
        sequences[r.sequence_id].append(r)
    return texts, sequences


def test_every_id_is_packed_once_with_little_padding(spark, library):
    rng = random.Random(3)
    letters = "aбé٣7'.,-#́Ωñ中🙂 \t\n "
    texts = [*ODD, *("".join(rng.choices(letters, k=rng.randrange(2000))) for _ in range(600))]
    docs = spark.createDataFrame([(k, t, 1, "x") for k, t in enumerate(texts)], "doc_id long, text string, start int, key string")
    ids, sequences = _pieces(pack_examples(docs.repartition(2), PATH).collect())
    assert ids == {k: [*library(t), 2] for k, t in enumerate(texts)}
    sizes = [sum(r.length for r in s) for s in sequences.values()]
    padding = sum(4096 - n for n in sizes if n & (n - 1))
    assert max(sizes) <= 4096 and max(map(len, sequences.values())) <= 256 and padding < 0.002 * sum(sizes)
    assert pack_examples(docs.limit(0), PATH).count() == 0


def test_prompts_bear_no_loss(spark, library):
    rng = random.Random(5)
    rows = [(k, "why " * rng.randrange(300), "so " * rng.randrange(90)) for k in range(300)] + [(300, None, None)]
    docs = spark.createDataFrame(rows, "doc_id int, ask string, text string")
    limits = Limits(tokens=512, examples=5, loss=150)
    ids, sequences = _pieces(pack_examples(docs, PATH, limits, prompt="ask").collect())
    assert ids == {k: [*library(a), *library(t), 2] for k, a, t in rows}
    free = {k: len(library(a)) for k, a, _ in rows}
    for pieces in sequences.values():
        loss = sum(max(0, r.start + r.length - max(r.start, free[r.doc_id])) for r in pieces)
        assert len(pieces) <= 5 and sum(r.length for r in pieces) <= 512 and loss <= 150


def test_many_tiny_examples_leave_no_padding():
    packer = Packer(Limits(64, 4, 64))
    for k in range(3000):
        packer.add(k, 1 + k % 3)
    packer.finish()
    sizes = [sum(n for *_, n in s) for s in packer.sequences]
    assert sum(sizes) == 6000 and all(n & (n - 1) == 0 for n in sizes) and max(map(len, packer.sequences)) <= 4
