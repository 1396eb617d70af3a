"""Token ids, packing and token files against the tokenizers library and plain Python."""

from __future__ import annotations

import random
import time
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hirelake.llm import bpe, packing, token_files
from hirelake.llm.tokens import ByteLevelEncoder, Encoder, WordEndEncoder, encoder, token_ids, tokenizer_file
from hirelake.session import new_work_folder

WORD = tokenizer_file("word_bpe_49k.json")
BYTE = tokenizer_file("byte_bpe_50k.json")

PARTS = ["the", " ", "  ", "\n", "\t", "Word", "it's", "don't.", ",", "...", "é", "é", "ΑΣ", "Σας", "½", "42", "\x1c",
         "\xa0", "　", "<|endoftext|>", "<|", "日本", "한", "한", "🙂", "́", "İ", "_", "'s", "'", "#!", "ß"]


def odd_texts() -> list[str | None]:
    """Random joins of awkward pieces, made up for the test."""
    pick = random.Random(7)
    joined = ["".join(pick.choices(PARTS, k=pick.randint(1, 12))) for _ in range(3000)]
    return [None, "", " ", "\n\n", "a" * 5000, "word " * 3000, *joined]


@pytest.mark.parametrize("path", [WORD, BYTE])
def test_encoder_equals_the_library(path):
    own, library = Encoder(path, remembered=500), Tokenizer.from_file(path)
    for text in odd_texts():
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == want, repr(text)


def test_word_end_encoder_equals_the_library():
    own, library = encoder(WORD), Tokenizer.from_file(WORD)
    assert isinstance(own, WordEndEncoder)
    newer = "a\u1c89b \U000323bf"  # unassigned, or assigned lately
    for text in [*odd_texts(), newer, *(f"Ab{chr(i)}c{chr(i)}'s" for i in range(0x3100))]:
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == want, repr(text)


def test_merging_by_rank_equals_the_library():
    own, library = bpe.WordBpe(WORD, remembered=500), Tokenizer.from_file(WORD)
    for text in odd_texts():
        want = library.encode(text or "", add_special_tokens=False).ids
        assert own.encode(text) == want, repr(text)
        assert own.decode(want) == library.decode(want, skip_special_tokens=False), repr(text)


def test_encoding_columns(spark):
    rows = spark.createDataFrame([(1, "Ab ab"), (2, None), (2, None)], "doc_id long, text string")
    got = rows.select("doc_id", bpe.encode("text", WORD).alias("ids")).withColumn("back", bpe.decode("ids", WORD))
    assert [r.back for r in got.orderBy("doc_id").collect()] == ["ab</w> ab</w>", "", ""]


def test_texts_are_encoded_once_for_ids_and_decoding(spark):
    runs = spark.sparkContext.accumulator(0)

    def counted(text: str) -> str:
        runs.add(1)
        return text

    ids = spark.range(20).select(bpe.encode(F.udf(counted)(F.lit("some words")), WORD).alias("ids"))
    assert ids.select("ids", bpe.decode("ids", WORD).alias("back")).distinct().count() == 1
    assert runs.value == 20


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_bits_round_trip_and_random_access(bits):
    ids = np.random.default_rng(1).integers(0, 2**bits, 1000).astype("<u4")
    packed = token_files.pack_bits(ids, bits)
    assert len(packed) == -(-1000 * bits // 8)
    for start, stop in [(0, 1000), (0, 0), (3, 4), (501, 999), (1000, 1000)]:
        assert token_files.unpack_bits(packed, bits, start, stop).tolist() == ids[start:stop].tolist()
    assert token_files.bits_for(2) == 1 and token_files.bits_for(65536) == 16 and token_files.bits_for(65537) == 17


def test_token_files_round_trip(spark):
    texts = odd_texts()[:400]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x"), (3, " ", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)
    path = new_work_folder(spark, "test-ids")
    token_files.write_token_files(docs, path, BYTE, 2)
    library, at = Tokenizer.from_file(BYTE), 0
    got = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert len(got) == len(rows)
    for row, (name, text, _) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))):
        want = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, row.n_tokens) == (name, at, len(want))
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        at += len(want)


def test_token_files_of_an_empty_table(spark):
    path = new_work_folder(spark, "test-ids")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, BYTE, 2)
    assert token_files.read_token_files(spark, path).count() == 0


@pytest.mark.parametrize("limits", [packing.Limits(64, 4, 64), packing.Limits(64, 64, 40), packing.Limits(128, 8, 128)])
def test_packing_keeps_every_token_and_every_limit(spark, limits):
    pick = random.Random(3)
    examples = {i: (pick.choice([1, 3, 20, 63, 64, 65, 700]), pick.choice([0, 5, 30])) for i in range(300)}
    rows = [(i, np.arange(n, dtype="<u4").tobytes(), loss) for i, (n, loss) in examples.items()]
    rows += [(1000, None, 0), (1001, b"", None)]
    table = spark.createDataFrame(rows, "doc_id long, ids binary, prompt long").repartition(3)
    got = packing.pack(table, limits, loss_from_col="prompt", pool_tokens=5000).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert pieces.keys() == examples.keys()
    for i, (n, _) in examples.items():
        own = sorted(pieces[i], key=lambda r: r.start)
        assert b"".join(r.piece_ids for r in own) == np.arange(n, dtype="<u4").tobytes()
        assert all(r.n_tokens == n and r.length == len(r.piece_ids) // 4 for r in own)
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert sum(r.length for r in own) <= limits.tokens and len(own) <= limits.segments
        loss = sum(max(0, r.start + r.length - max(r.start, examples[r.doc_id][1])) for r in own)
        assert loss <= limits.loss_tokens


def test_packing_documents_leaves_no_padding(spark):
    docs = spark.createDataFrame([(i, "some words " * (i % 40)) for i in range(500)], "doc_id long, text string")
    got = packing.pack(docs.select("doc_id", token_ids("text", WORD, 2).alias("ids")), packing.Limits(256)).collect()
    sizes = defaultdict(int)
    for r in got:
        sizes[r.sequence_id] += r.length
    assert all(n <= 256 and n & (n - 1) == 0 for n in sizes.values())


def test_very_short_documents_fill_sequences_quickly(spark):
    ids = np.arange(3, dtype="<u4").tobytes()
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit(ids).alias("ids")).coalesce(1)
    sizes = [r.n for r in packing.pack(docs).groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()]
    assert sum(sizes) == 9000 and sorted(sizes) == [8, 32, 256, 512, 4096, 4096]
    pool = packing.Pool(np.ones(300_000, np.int64), np.zeros(300_000, np.int64), packing.Limits())
    started = time.process_time()
    assert all(len(pool.next_sequence(4096)) == 4096 for _ in range(73))
    assert time.process_time() - started < 60


def test_byte_level_encoder_on_very_long_texts_and_special_tokens():
    library, own = Tokenizer.from_file(BYTE), encoder(BYTE)
    assert isinstance(own, ByteLevelEncoder) and isinstance(encoder(WORD), Encoder)
    for text in (" " * 400_000 + "x", "ab" * 100_000, "so <|endoftext|> it goes", *odd_texts()):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == want, repr(text)[:80]
