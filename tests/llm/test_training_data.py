"""Each operator against a brute-force answer, an exact round trip or held-out rows, on small invented texts.

The personal data, insults and damaged texts below are made up for the tests.
"""

import base64
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopsnap.llm import byte_pairs, language_model, mixing, near_duplicates, nearest_neighbours
from shopsnap.llm import personal_data, quality, repeated_passages, token_files, toxicity
from shopsnap.llm.pieces import PieceEncoder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score string"
WORDS = [a + b for a in ("sta", "mer", "lo", "vin", "cour", "pel") for b in ("ne", "ling", "ta", "rd", "so", "é")]


def _texts():
    rng = random.Random(4)
    prose = [" ".join(rng.choices(WORDS, k=rng.randrange(60, 160))) + "." for _ in range(40)]
    edited = [t.replace(t.split()[30], "changed", 1) for t in prose[:8]]
    return [*prose, *edited, *prose[:3], prose[5][:250] + " tail", "", None, " \n\t", "one two", "ab" * 400, prose[1] * 60]


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, None if k % 9 == 0 else "en", f"s{k % 3}", 1, "x") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages_match_every_window(docs, texts, empty):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[k : k + 200] for t in raw for k in range(len(t) - 199))
    got = {r.doc_id: r for r in repeated_passages.cut_repeats(docs).collect()}
    for key, t in enumerate(raw):
        cut = {b for k in range(len(t) - 199) if seen[t[k : k + 200]] > 1 for b in range(k, k + 200)}
        assert bytes(got[key].kept) == bytes(c for b, c in enumerate(t) if b not in cut)
        assert (got[key].n_bytes, got[key].n_removed) == (len(t), len(cut))
        assert got[key].n_spans == sum(b - 1 not in cut for b in cut)
    assert repeated_passages.cut_repeats(empty).count() == 0


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(docs, texts, empty):
    sets, root = [*map(_shingles, texts)], list(range(len(texts)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                root = [root[j] if r == root[i] else r for r in root]
    groups = {r.doc_id: (r.group, r.n_shingles) for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert [groups[k][1] for k in range(len(sets))] == [*map(len, sets)]
    for i in range(len(sets)):
        for j in range(i):
            assert (groups[i][0] == groups[j][0] and groups[i][0] is not None) == (root[i] == root[j])
    kept = near_duplicates.drop_near_duplicates(docs.union(docs.where("doc_id = 0")))
    assert kept.columns == docs.columns and kept.count() == len(set(root)) and kept.where("doc_id = 0").count() == 1
    assert near_duplicates.drop_near_duplicates(empty).count() == 0


def test_dropping_a_few_near_duplicates_leaves_texts_in_place(docs):
    """The numbers of the rows to drop are sent to the texts, not both to a common place."""
    plan = near_duplicates.drop_near_duplicates(docs)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "hashpartitioning" not in plan


def test_near_duplicates_on_one_template_are_all_found(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefghij", k=9))
    template, texts = " ".join(word() for _ in range(164)), []
    for _ in range(400):  # 0.80 similar through the template, but 0.875 within a pair
        same = " ".join(word() for _ in range(8))
        texts += [" ".join([template, same, *(word() for _ in range(12))]) for _ in range(2)]
    table = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    group = {r.doc_id: r.group for r in near_duplicates.group_near_duplicates(table).collect()}
    assert all(group[k] == group[k + 1] for k in range(0, 800, 2)) and len({*group.values()}) == 400


def test_personal_data_is_found_and_masked(spark):
    text = "é a.b@mail.example.org, 10.0.0.255 1.2.3.999 4111 1111 1111 1111 +49 (30) 1234-567 password=abc1234"
    spans = personal_data.find_spans(text)
    found = {kind: [text[a:b] for a, b in places] for kind, places in spans.items()}
    assert found["email"] == ["a.b@mail.example.org"] and found["ip"] == ["10.0.0.255"]
    assert found["phone"] == ["+49 (30) 1234-567"] and found["account"] == ["abc1234"]
    rows = spark.createDataFrame([(1, text, "x"), (2, None, "x"), (2, "", None)], "doc_id int, text string, items string")
    masked = {(r.doc_id, r.text) for r in personal_data.mask_personal_data(rows).collect()}
    assert (2, None) in masked and (2, "") in masked
    assert not any("@" in (t or "") or "abc1234" in (t or "") for _, t in masked)


@pytest.mark.parametrize("text, value", [  # all made up for the test
    ("IBAN: DE89 3704 0044 0532 0130 00 BIC", "DE89 3704 0044 0532 0130 00"),
    ("my iban DE89370400440532013000.", "DE89370400440532013000"),
    ("account number 12345678, thanks", "12345678"),
    ("Account No. 1234 5678 90", "1234 5678 90"),
    ("acct: AB-12/9931", "AB-12/9931"),
    ("password: correcthorse.", "correcthorse"),
    ('{"password": "two words", "n": 1}', "two words"),
    ("secret=a,b!c", "a,b!c"),
    ("an account of 12 people, no password needed", None),
    ("The secret: patience.", None),
    ("Token: a unit of text", None),
    ("token: x7f3kq", "x7f3kq"),
    ("secret = hunter", "hunter"),
])
def test_each_cue_has_its_values(text, value):
    assert [text[a:b] for a, b in personal_data.find_spans(text)["account"]] == ([value] if value else [])


def test_token_files_give_back_the_library_ids(spark, docs, texts, tmp_path, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(docs, str(tmp_path / "ids"), path)
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect())
    library, start = Tokenizer.from_file(path), 0
    for row, text in zip(rows, texts, strict=True):
        assert list(row.ids) == [*library.encode(text or "", add_special_tokens=False).ids, 0] and row.start == start
        start += len(row.ids)
    token_files.write_token_files(empty, str(tmp_path / "none"), path)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_part_of_a_shard_is_read_alone():
    ids = np.random.default_rng(1).integers(0, 5, 5000)
    rules, sequence = token_files.compress(ids)
    lengths = token_files.symbol_lengths(rules)
    assert len(rules) and len(sequence) < len(ids) and (token_files.expand(sequence, rules) == ids).all()
    for a, b in ((0, 5000), (17, 18), (1234, 4321)):
        assert (token_files.read_ids(rules, lengths, sequence, a, b) == ids[a:b]).all()


def test_neighbours_match_brute_force_and_skip_odd_vectors(spark):
    x = np.random.default_rng(2).standard_normal((300, 8)).round(2)
    x[50] = x[51] = x[52]
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0, k=5).orderBy("query_id", "rank").collect()
    want = [
        (q, r + 1, i) for q in range(0, 300, 50)
        for r, (_, i) in enumerate(sorted((-(x[i] * x[q]).sum(), i) for i in range(300) if i != q)[:5])
    ]
    assert [(r.query_id, r.rank, r.vec_id) for r in got] == want


def test_forest_finds_neighbours_among_few_candidates():
    draw = np.random.default_rng(6)
    for scale in (np.ones((12_000, 1)), np.exp(0.1 * draw.standard_normal((12_000, 1)))):
        x = draw.standard_normal((12_000, 48))
        x *= scale / np.linalg.norm(x, axis=1, keepdims=True)
        asked = np.arange(0, len(x), 100)
        under = np.array([*nearest_neighbours.Forest(x).candidates(x[asked])])
        products = x[asked] @ x.T
        products[np.arange(len(asked)), asked] = -np.inf
        nearest = np.argsort(-products, axis=1)[:, :20]
        assert np.take_along_axis(under, nearest, 1).mean() >= 0.9 and under.mean() < 0.6
        found = nearest_neighbours.search_block([np.array([k]) for k in range(len(x))], x, asked, x[asked], 20)
        assert len({(q, i) for q, i, _ in found} & {(q, i) for q, row in zip(asked.tolist(), nearest.tolist()) for i in row}) >= 0.9 * nearest.size


def test_long_words_match_the_library_and_are_told_apart():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        lines = file.read()
    ranks = {base64.b64decode(a): int(b) for a, b in (x.split() for x in lines.splitlines() if x)}
    library = tiktoken.Encoding("letters", pat_str=r"\p{L}+", mergeable_ranks=ranks, special_tokens={})
    rng, ours = random.Random(3), byte_pairs.BytePairs(lines)
    # Two made-up words whose letters change places wherever the number of ones in the place is odd or even.
    twins = ["".join("ab"[(k.bit_count() + odd) % 2] for k in range(4096)) for odd in (0, 1)]
    words = [*twins, "a" * 9000, "".join(rng.choices("etaoinshrdlu", k=20_000)), "".join(rng.choices("заявленибйé", k=6000))]
    data = [w.encode() for w in words]
    ids, offsets = ours.encode(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [library.encode(w) for w in words]
    huge = np.frombuffer("".join(rng.choices("etaoinshrdlu", k=1_000_000)).encode(), np.uint8)
    ids, offsets = ours.encode(huge, np.array([0, len(huge)]))
    assert ours.decode(ids.astype(np.int64), offsets)[0].tobytes() == huge.tobytes()


def test_byte_pairs_decode_to_the_text(docs, texts):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    rows = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, ranks), ranks).collect()
    assert {r.doc_id: bytes(r.decoded).decode() for r in rows} == {k: t or "" for k, t in enumerate(texts)}


def test_quality_rejects_faults_that_rules_agree_on(spark):
    rng = random.Random(9)
    clean = [" ".join(rng.choices(WORDS, k=120)) + ". " + " ".join(rng.choices(WORDS, k=20)) + "." for _ in range(60)]
    marked = [" ".join(w + "###" for w in t.split()) for t in clean[:10]]
    rows = [(k, t) for k, t in enumerate([*clean, *marked, "too short", "", None, "same words again " * 60])]
    judged = quality.judge_quality(spark.createDataFrame(rows, "doc_id int, text string"), ["doc_id"]).collect()
    assert {r.doc_id for r in judged if r.kept} == set(range(60))
    repeated = next(r.measures for r in judged if r.doc_id == 73)
    assert (repeated.n_words, repeated.n_repeat_words) == (180, 180)


def test_mixture_meets_targets(spark):
    rows = [(k, "word " * 20, "en", "big" if k % 4 else "small") for k in range(4000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    share = spark.createDataFrame([("big", 0.5), ("small", 0.5)], "source string, share double")
    kept = mixing.mix_sources(table, {"source": share}, kept_share=0.4).groupBy("source").count().collect()
    sizes = {r.source: r["count"] for r in kept}
    assert abs(sizes["big"] - 800) < 100 and abs(sizes["small"] - 800) < 100
    # There are only 1000 small ones, so the default share of all tokens is out of reach.
    kept = mixing.mix_sources(table, {"source": share}).groupBy("source").count().collect()
    sizes = {r.source: r["count"] for r in kept}
    assert sizes["small"] == 1000 and abs(sizes["big"] - 1000) < 100
    assert mixing.mix_sources(table.limit(0)).count() == 0


def test_toxicity_ignores_which_group_is_named():
    rng = random.Random(3)
    plain = [" ".join(rng.choices(WORDS, k=30)) for _ in range(400)]
    texts = [t + (" you vile scum" if k % 2 else "") + (" women" if k % 2 and k % 3 else "") for k, t in enumerate(plain)]
    model = toxicity.fit_toxicity(texts[:300], np.arange(300) % 2)
    import pyarrow as pa

    held_out = model.score(pa.array(texts[300:])) >= 0.5
    assert (held_out == (np.arange(300, 400) % 2 == 1)).mean() > 0.97
    women, men = model.score(pa.array([plain[0] + " women", plain[0] + " men"]))
    assert women < 0.5 and abs(women - men) < 0.1


def test_subword_lattice_sums_all_segmentations():
    pieces = [b" ", b"a", b"b", b" a", b"ab", b" ab"]
    shares = np.array([0.2, 0.2, 0.1, 0.2, 0.2, 0.1])
    data = np.frombuffer(b"ab", np.uint8)
    score = language_model.Pieces(pieces, np.log(shares)).score(data, np.array([0]), np.array([2]))
    assert np.isclose(np.exp(score[0]), 0.2 * 0.2 * 0.1 + 0.2 * 0.2 + 0.2 * 0.1 + 0.1)


def test_long_pieces_are_read():
    pieces = language_model.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert pieces.longest > 16


def test_unigram_base_matches_counts(docs, texts):
    model = language_model.train_language_model(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    words = [[*(t or "").split(), None] for t in texts]
    counts = Counter(w for t in words for w in t)
    total = sum(counts.values())
    for row in language_model.score_texts(docs, model).collect():
        want = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words[row.doc_id])
        assert np.isclose(row.base_score, want) and row.n_tokens == row.n_known == len(words[row.doc_id])


def test_telling_pieces_apart_takes_little_memory():
    """Many texts at once take no more than a few of them, and their ids stay the same."""

    class Lengths(PieceEncoder):
        def encode_pieces(self, pieces):
            return np.array([*map(len, pieces)], np.int32), np.ones(len(pieces), np.int64)

    texts = [f"text {k % 97} é, it's one of many  words\n" * 40 for k in range(1200)]
    offsets = np.cumsum([0, *(len(t.encode()) for t in texts)])
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    alone = [Lengths().encode(data[a:b], np.array([0, b - a]))[0] for a, b in zip(offsets[:5], offsets[1:6])]
    tracemalloc.start()
    ids, begins = Lengths().encode(data, offsets)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert ids.sum() == len("".join(texts)) and begins[-1] == len(ids)
    assert all((ids[a:b] == one).all() for a, b, one in zip(begins, begins[1:], alone))
    assert peak < 45 * len(data)
