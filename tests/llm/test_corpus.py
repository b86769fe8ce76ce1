"""The corpus operators against brute force, round trips and held-out accuracy.

All texts, credentials and pages here are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from recwright.llm import (credentials, language, line_quality, near_dedup, packing, piece_lattice, queries, reference_dedup, suffix_dedup,
                           vector_search, warc)
from recwright.llm.piece_lattice import PieceLattice
from recwright.llm.word_bpe import WordBpe

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZERS = os.environ["TOKENIZER_DIR"]


def sample_rows() -> list[tuple]:
    """Random documents with shared passages, copies and odd rows."""
    rnd = random.Random(5)
    words = ["".join(rnd.choice("abcdeé") for _ in range(rnd.randint(1, 7))) for _ in range(40)]
    text = lambda n: "".join(rnd.choice(words) + rnd.choice([" ", " ", "\n", "  ", "\t"]) for _ in range(n))
    passages = [text(60) for _ in range(5)]
    rows = []
    for i in range(150):
        value = text(rnd.randint(0, 120))
        if rnd.random() < 0.6:
            value += rnd.choice(passages)[rnd.randint(0, 60):] + text(rnd.randint(0, 50))
        if rnd.random() < 0.1 and rows:
            value = rnd.choice(rows)[1]
        rows.append((i, value))
    return rows + [(300, None), (301, ""), (302, "x" * 5000), (None, text(90)), (303, passages[0] * 3), (303, passages[0] * 3)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(sample_rows(), "doc_id long, text string").repartition(5)


def without_repeats(rows: list[tuple], window: int, unit: str) -> collections.Counter:
    split = (lambda t: list((t or "").encode())) if unit == "bytes" else (lambda t: WORD.findall(t or ""))
    sequences = [split(t) for _, t in rows]
    count = collections.Counter(tuple(s[i: i + window]) for s in sequences for i in range(len(s) - window + 1))
    out = collections.Counter()
    for (doc, _), s in zip(rows, sequences):
        gone = [False] * len(s)
        for k in range(len(s) - window + 1):
            if count[tuple(s[k: k + window])] > 1:
                gone[k: k + window] = [True] * window
        kept = [x for x, cut in zip(s, gone) if not cut]
        out[doc, len(s), sum(gone), bytes(kept) if unit == "bytes" else " ".join(kept)] += 1
    return out


@pytest.mark.parametrize("most_variants", [8192, 3])  # the second settles large groups by counting
def test_repeated_bytes_and_words(docs, most_variants):
    cut = suffix_dedup.remove_repeated_bytes(docs, window=60, keep_first=False, most_variants=most_variants)
    got = collections.Counter((r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in cut.collect())
    assert got == without_repeats(sample_rows(), 60, "bytes")
    cut = reference_dedup.remove_repeated_words(docs, window=12, most_variants=most_variants)
    got = collections.Counter((r.doc_id, r.n_words, r.n_removed, " ".join(WORD.findall(bytes(r.kept).decode()))) for r in cut.collect())
    assert got == without_repeats(sample_rows(), 12, "words")


@pytest.mark.parametrize("most_variants", [8192, 0])
def test_first_copy_stays(spark, most_variants):
    passage = "".join(random.Random(1).choices("abcdefgh", k=300))
    rows = [(2, "x" + passage + "y"), (1, "head " + passage), (3, passage)]
    cut = suffix_dedup.remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string"), window=50, most_variants=most_variants)
    assert {r.doc_id: bytes(r.kept).decode() for r in cut.collect()} == {1: "head " + passage, 2: "xy", 3: ""}


@pytest.mark.parametrize("length", [1, 5, 8, 20, 30])
def test_previous_factors_are_the_longest(length):
    rnd = random.Random(length)
    for size in range(length, 90, 7):
        text = ("".join(rnd.choices("ab", k=max(1, size // 2))) * 3)[:size].ljust(size, "a")
        starts = np.arange(size - length + 1)
        source, found = suffix_dedup.previous_factors(np.frombuffer(text.encode(), np.uint8), starts, length)
        shared = lambda i, j: len(os.path.commonprefix([text[i: i + length], text[j: j + length]]))
        assert found.tolist() == [max((shared(i, j) for j in range(i)), default=0) for i in starts]
        assert all(j < i and shared(i, j) == n for i, j, n in zip(starts, source, found) if n)


@pytest.mark.parametrize("most_together", [20_000, 4])  # the second compares large groups in parts
def test_near_duplicates(spark, most_together):
    rnd = random.Random(3)
    rows = []
    for base in range(12):
        words = [f"w{rnd.randint(0, 5000)}" for _ in range(120)]
        for _ in range(rnd.randint(1, 12)):
            copy = list(words)
            for _ in range(rnd.randint(0, 4)):
                copy[rnd.randrange(120)] = f"new{rnd.randint(0, 5000)}"
            rows.append((len(rows), " ".join(copy)))
    rows += [(900, None), (901, " \n"), (902, "two words"), (903, "two words"), (903, "two words")]
    sets = [frozenset(zip(*(w[k:] for k in range(min(5, len(w)))))) for w in (WORD.findall(t or "") for _, t in rows)]
    label = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a == b or len(a & b) >= 0.8 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    expected = collections.Counter((doc, min(rows[j][0] for j in range(len(rows)) if label[j] == label[i])) for i, (doc, _) in enumerate(rows))
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    got = near_dedup.near_duplicates(frame, most_together=most_together).collect()
    assert collections.Counter((r.doc, r.class_id) for r in got) == expected
    assert near_dedup.keep_one(frame).count() == len({c for _, c in expected})


def test_copies_whose_repeated_lines_differ_in_number(spark):
    rnd = random.Random(8)
    text = lambda n: " ".join(f"w{rnd.randint(0, 50_000)}" for _ in range(n))
    rows = []
    for i in range(0, 40, 2):
        body, line = text(200), text(10)
        rows += [(i, f"{body}\n{line}"), (i + 1, body + f"\n{line}" * rnd.choice([20, 40, 80]))]
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc: r.class_id for r in got} == {i: i - i % 2 for i in range(40)}


def test_edges_in_any_order_make_components(spark):
    edges = spark.createDataFrame([(5, 4), (3, 4), (2, 3), (9, 8), (7, 7), (1, 2)], "a long, b long")
    assert {(r.node, r.root) for r in near_dedup.components(edges).collect()} == {(1, 1), (2, 1), (3, 1), (4, 1), (5, 1), (7, 7), (8, 8), (9, 8)}


def kinds(text: str) -> list[tuple[str, str]]:
    certain = credentials.certain_spans(text)
    found = sorted(certain + credentials.linked_spans(text, certain, 200))
    return [(credentials.KINDS[kind], text[start:end]) for start, kind, end in found]


def test_secrets():
    assert kinds("password = 'abc' secret:abcdef") == [("assign", "secret:abcdef")]
    assert kinds("AKIA" + "Q" * 16 + " " + "0af1" * 6) == [("access", "AKIA" + "Q" * 16), ("hex", "0af1" * 6)]
    weak = "Zx81" * 6
    assert kinds(weak) == [] and kinds("login: someone") == [] and kinds("") == []
    assert [k for k, _ in kinds(f"https://db.example.com login: someone {weak}")] == ["endpoint", "identifier", "secret"]
    assert kinds(f"login: someone {'.' * 300} {weak}") == []


def test_links_and_names_are_no_secrets():
    page = "User: alice wrote on example.com/2021/05/some-long-title about Gardens"
    assert kinds(page) == []
    assert kinds("User: alice set someLongAttributeName=5") == []
    assert kinds("User: alice has ABCDEFGHIJ0123456789KL and more") == []


def test_line_counts_and_labels():
    texts = ["a b c d e f a b c d e\nx\nx\n\n", None, "", "é# |\n", "one\ntwo"]
    lines = line_quality.Lines(pa.array(texts))
    assert lines.n_words.tolist() == [13, 0, 0, 2, 2] and lines.word_chars.tolist() == [13, 0, 0, 3, 6]
    assert lines.n_symbols.tolist() == [0, 0, 0, 2, 0] and lines.n_dup_lines.tolist() == [1, 0, 0, 0, 0]
    assert lines.n_repeat_words.tolist() == [10, 0, 0, 0, 0]
    model = line_quality.LineModel(to_content=-2.0, to_boilerplate=-2.0)
    rnd = np.random.default_rng(2)
    for _ in range(50):
        scores = rnd.normal(size=6)
        value = lambda y: sum(s for s, c in zip(scores, y) if c) - 2.0 * sum(a != b for a, b in zip(y, y[1:]))
        best = max((tuple(bool(n >> k & 1) for k in range(6)) for n in range(64)), key=value)
        assert tuple(line_quality.label_lines(scores.tolist(), [0] * 6, model)) == best


def test_boilerplate_at_the_end_of_long_documents_is_learned(spark):
    clean, marks = "these are plain words of a story", "<<|| MENU || 12 ## 34 >>"
    rows = [(i, "\n".join([clean] * 80 + [marks if i % 2 else clean] * 120)) for i in range(60)]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i, _ in rows], "doc_id long, quality int")
    model = line_quality.train_line_model(spark.createDataFrame(rows, "doc_id long, text string"), labels)
    pages = spark.createDataFrame([(0, "\n".join([clean] * 50)), (1, "\n".join([marks] * 50))], "doc_id long, text string")
    share = {r.doc_id: r.content_share for r in line_quality.judge_documents(pages, model).collect()}
    assert share[0] > 0.9 and share[1] < 0.1
    starts = [line_quality.run_start(200, 60, draw) for draw in range(259)]
    assert min(starts) == 0 and max(starts) == 140 and starts.count(0) == starts.count(140) == 60


def test_languages_on_held_out_rows(spark, sf_small):
    table = spark.read.parquet(f"{sf_small}/documents.parquet")
    samples = language.sample_languages(table.filter("doc_id % 3 != 1"))
    held_out = language.identify_languages(table.filter("doc_id % 3 = 1"), samples)
    assert held_out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",)], "text string")
    assert {(r.lang_pred, r.score) for r in language.identify_languages(odd, samples).collect()} == {("und", 0.0)}


def test_top_k_with_ties_and_odd_vectors(spark):
    rnd = random.Random(4)
    rows = [(i, [float(rnd.randint(-2, 2)) for _ in range(4)]) for i in range(300)]
    rows += [(300, None), (400, [1.0, None, 0.0, 0.0]), (500, [float("nan")] * 4), (600, [])]
    frame = spark.createDataFrame(rows, "vec_id long, v array<double>")
    found = vector_search.top_k(frame.select("vec_id", vector_search.whole_terms(F.col("v"), 1.0).alias("terms")), F.col("vec_id") % 100 == 0, 5)
    good = [r for r in rows if r[0] < 300 or r[0] == 600]
    expected = set()
    for i, q in good:
        if i % 100 == 0:
            scored = sorted((-sum(int(a * b) for a, b in zip(q, v)), j) for j, v in good if j != i)[:5]
            expected |= {(i, k + 1, j, -s) for k, (s, j) in enumerate(scored)}
    assert {tuple(r) for r in found.collect()} == expected


def test_archives_round_trip(spark):
    rows = [(i, None if i % 2 else "http://a.example/é\r\nx", ["x" * 5000, "y" * 10, None, "é" * 600, ""][i % 5]) for i in range(40)]
    archives = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3))
    last = {html: i for i, _, html in rows if html and len(html.encode()) >= 1000}
    expected = set()
    for i, _, html in rows:
        data, stored = (html or "").encode(), last.get(html, i)
        expected.add((i, len(data), hashlib.sha1(data).hexdigest(), "response" if stored == i else "revisit", None if stored == i else stored))
    for range_bytes in (1 << 24, 97):
        records = warc.read_archives(archives, range_bytes)
        assert records.count() == len(rows)
        assert {tuple(r) for r in records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()} == expected


ODD_TEXTS = ["I'm don't 's", "abc123 4a5!? ß İstanbul ΟΔΥΣΣΕΥΣ", "é café K", "日本語 text 한국어", "<|endoftext|> x", "\0 a\0b \1", "  a  ", "😀👍🏽", "", None]


def test_word_ids_equal_the_tokenizer():
    encoder = WordBpe(os.path.join(TOKENIZERS, "word_bpe_49k.json"))
    ids, first = encoder.ids(pa.array(ODD_TEXTS))
    for text, a, b in zip(ODD_TEXTS, first[:-1], first[1:]):
        assert ids[a:b].tolist() == encoder._slow.encode(text or "", add_special_tokens=False).ids


def test_segmentations_decode_and_come_in_order():
    lattice = PieceLattice(os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    for text, (scores, ids) in zip(ODD_TEXTS, lattice.segment(pa.array(ODD_TEXTS), 4)):
        assert scores == sorted(scores, reverse=True) and len({x.tobytes() for x in ids}) == len(ids)
        assert all(lattice.join(x) == (text or "").encode() for x in ids)
        assert np.allclose(scores, [-lattice.cost[x].sum() for x in ids])


def test_packing_is_gapless(spark):
    rows = [(i, "word " * n) for i, n in enumerate([0, 1, 5, 99, 100, 101, 250, 7, 7])] + [(9, None)]
    pieces = packing.token_pieces(spark.createDataFrame(rows, "doc_id long, text string"), os.path.join(TOKENIZERS, "word_bpe_49k.json"), most=100)
    packed = packing.pack_pieces(pieces, most=100)
    bins = collections.defaultdict(list)
    for r in packed.collect():
        assert len(r.ids) == 4 * r.length and r.start == 100 * r.piece
        bins[r.sequence_id].append((r.offset, r.length))
    for parts in bins.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 100
    assert sum(len(r.ids) for r in packing.token_sequences(packed).collect()) == 4 * sum(n for parts in bins.values() for _, n in parts)


def test_pipeline_stages_take_odd_and_empty_documents(spark, sf_tiny):
    table = spark.read.parquet(f"{sf_tiny}/documents.parquet").withColumn("kept", F.lit("own")).withColumn("row", F.lit(1))
    odd = spark.createDataFrame([(None, None, None, None, None, "own", 1), (7, "", "en", None, 0, "own", 1)], table.schema)
    for docs in (table.unionByName(odd).unionByName(odd), table.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, sf_tiny)
            assert docs.columns == table.columns
            docs = corpus_pipeline.materialize(docs)
        corpus_pipeline.packed_sequences(spark, docs, sf_tiny).count()


def test_piece_tables_are_small_and_decoding_needs_none():
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    lattice, reader = PieceLattice(path), PieceLattice(path, encodes=False)
    tables = [*lattice._tables.values(), lattice._long]
    assert sum(part.nbytes for table in tables for _, *parts in table._levels for part in parts) < 40_000_000
    assert not hasattr(reader, "_tables")
    ids = lattice.segment(pa.array(["made up  text"]), 1)[0][1][0]
    assert reader.join(ids) == b"made up  text"


def test_every_document_gets_its_eight_best_segmentations(spark, tmp_path):
    rows = [(n, text) for n, text in enumerate(["some made up words " * 40, "", None, "ab"] + ["more words, made up too"] * 300)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    lattice = PieceLattice(os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    found = queries.segmented_documents(spark, str(tmp_path)).collect()
    assert len(found) == len(rows) and all(r["round_trip"] for r in found)
    for r in sorted(found)[:5]:
        scores, ids = lattice.segment(pa.array([rows[r["doc_id"]][1]], pa.string()), 8)[0]
        assert r["scores"] == pytest.approx(scores) and r["paths_crc32"] == [zlib.crc32(x.tobytes()) for x in ids]
    assert len(found[0]["scores"]) == 8
    model = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    whole = spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", "text", piece_lattice.encode_best(F.col("text"), model).alias("best"))
    whole = whole.select("doc_id", "text", F.transform("best", lambda x: F.crc32(x["ids"])).alias("crc"), piece_lattice.decode(F.get("best", F.lit(7))["ids"], model).alias("last"))
    crc = {r["doc_id"]: r["paths_crc32"] for r in found}
    assert all(r["crc"] == crc[r["doc_id"]] and r["last"] in (None, r["text"]) for r in whole.collect())
