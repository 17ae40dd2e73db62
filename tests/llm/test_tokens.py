import random
import zlib
from array import array
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfspace.llm import grammar
from shelfspace.llm.packing import pack_documents, packed_documents, plan_sequences
from shelfspace.llm.storage import new_folder, table
from shelfspace.llm.token_files import FIRST_RULE, SHARD, decode_document, document_tokens, token_index, write_token_files
from shelfspace.llm.tokens import TextEncoder, tokenizer_file

# Made-up texts with spaces, contractions, control strings and letters of several scripts.
ODD = ["", " ", "  a  b ", "it's DON'T 's", "x\t\ty \n\n z", "A—b ½ Ünï", "12ab 3", "end <|endoftext|> \n", "日本語 text", "word " * 3000, "x" * 5000]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_tokenizer_s(spark, data_dir, name):
    plain = Tokenizer.from_file(tokenizer_file(name))
    ours = TextEncoder(Path(tokenizer_file(name)).read_bytes())
    texts = [r.text or "" for r in table(spark, f"{data_dir}/sf0.001", "documents").select("text").collect()]
    for text in ODD + texts:
        assert ours.encode(text) == array("I", plain.encode(text, add_special_tokens=False).ids).tobytes()


@pytest.mark.parametrize("seed", range(5))
def test_plan_gives_every_piece_its_own_place(seed):
    rng = random.Random(seed)
    counts = Counter(min(100, int(rng.paretovariate(0.7) * 5)) for _ in range(3000))
    filled, ranks = defaultdict(list), defaultdict(set)
    runs = sorted(plan_sequences(dict(counts), 100))
    for (size, rank, per, first, offset), following in zip(runs, [*runs[1:], (0, 0, 0, 0, 0)]):
        end = following[1] if following[0] == size else counts[size]
        for r in range(rank, end):
            ranks[size].add(r)
            filled[first + (r - rank) // per].append((offset + (r - rank) % per * size, size))
    assert {s: len(r) for s, r in ranks.items()} == dict(counts)
    for places in filled.values():
        at = 0
        for offset, size in sorted(places):
            assert offset == at
            at += size
        assert at <= 100 and sum(3 * size > 100 for _, size in places) <= 2
    assert len(filled) <= 1.02 * max(sum(s * n for s, n in counts.items()) / 100, sum(n for s, n in counts.items() if s > 50)) + 1


def test_packed_sequences_are_gapless_and_hold_whole_documents(spark, data_dir):
    docs = table(spark, f"{data_dir}/odd", "documents")
    pieces = packed_documents(spark, f"{data_dir}/odd").collect()
    by_sequence, by_doc = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_sequence[p.sequence_id].append((p.offset, p.length))
        by_doc[p.doc_id].append((p.piece, p.start, p.length))
    for places in by_sequence.values():
        ends = [0, *(o + n for o, n in sorted(places))]
        assert [o for o, _ in sorted(places)] == ends[:-1] and ends[-1] <= 1024
    encode = TextEncoder(Path(tokenizer_file("byte_bpe_50k.json")).read_bytes()).encode
    for r in docs.collect():
        parts = sorted(by_doc[r.doc_id])
        assert sum(n for *_, n in parts) == len(encode(r.text or "")) // 4 + 1 and all(n == 1024 for *_, n in parts[1:])


def test_packing_odd_rows(spark):
    rows = [(1, None), (1, None), (None, "a"), (2, "b " * 4000)]
    got = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer_file("byte_bpe_50k.json")).collect()
    assert sum(len(r.ids) for r in got if r.doc_id == 1) == 8 and len({(r.sequence_id, r.offset) for r in got}) == len(got)
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_grammar_round_trip_and_single_documents():
    rng = np.random.default_rng(3)
    for ids in (np.zeros(0), np.array([2]), np.array([5] * 999 + [2]), rng.integers(0, 9, 20_000), np.tile(rng.integers(0, 900, 70), 90)):
        ids = ids.astype(np.uint32)
        symbols, rules, lengths = grammar.compress(ids, FIRST_RULE, 2)
        assert (grammar.expand(symbols, rules, FIRST_RULE) == ids).all()
        assert grammar.symbol_lengths(symbols, lengths, FIRST_RULE).sum() == len(ids)
        assert not (rules == 2).any()


def test_files_hold_all_ids_in_order(spark, data_dir):
    encode = TextEncoder(Path(tokenizer_file("word_bpe_49k.json")).read_bytes()).encode
    start, expected = 0, []
    for r in table(spark, f"{data_dir}/odd", "documents").orderBy("doc_id").collect():
        ids = encode(r.text or "") + b"\2\0\0\0"
        expected.append((r.doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert sorted(map(tuple, document_tokens(spark, f"{data_dir}/odd").collect())) == expected


def test_one_document_is_decoded_alone(spark):
    target = new_folder(spark, "tokens")
    rows = [(k, "some words again and again " * k) for k in range(30)] + [(None, None)]
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer_file("word_bpe_49k.json"), target)
    encode, found = TextEncoder(Path(tokenizer_file("word_bpe_49k.json")).read_bytes()).encode, {}
    for shard in spark.read.schema(SHARD).parquet(target).collect():
        found |= {d: decode_document(shard, k).tobytes() for k, d in enumerate(shard["doc_ids"])}
    assert found == {d: encode(t or "") + b"\2\0\0\0" for d, t in rows}
    assert token_index(spark, target).count() == 31
