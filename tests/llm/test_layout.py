"""Packing, sharding, token files, chat format, duplicates and the pipeline on rows that the tests build."""

import collections
import glob
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from reviewlab.llm import chat
from reviewlab.llm.feistel import permute_indexes
from reviewlab.llm.graph import connected_components
from reviewlab.llm.packing import Packing, pack_documents, plan_packing
from reviewlab.llm.repeats import SuffixIndex, remove_repeats
from reviewlab.llm.sharding import assign_shards
from reviewlab.llm.simhash import link_close, near_duplicates
from reviewlab.llm.token_shards import write_training_order
from reviewlab.llm.tokens import load_encoder, token_ids

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklmnoprstu", k=rng.randint(2, 9))) for _ in range(n))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts], DOCS)


def fewest_bins(lengths, capacity):
    """By trying every bin for every piece."""
    lengths, best = sorted(lengths, reverse=True), len(lengths)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= lengths[i]}:
            rest = list(rooms)
            rest.remove(room)
            place(i + 1, [*rest, room - lengths[i]])
        place(i + 1, [*rooms, capacity - lengths[i]])

    place(0, [])
    return best


def test_reduction_never_costs_a_bin():
    rng = random.Random(1)
    for _ in range(150):
        lengths = [rng.randint(1, 20) for _ in range(8)]
        packing = Packing(collections.Counter(lengths), 20)
        packing.reduce()
        left = [length for length, n in packing.left.items() for _ in range(n)]
        assert packing.n_bins + (fewest_bins(left, 20) if left else 0) == fewest_bins(lengths, 20)


def test_plan_fills_bins_without_gaps():
    counts = {length: 1 + length * 7 % 11 for length in range(1, 65)}
    bins = collections.defaultdict(list)
    for p in plan_packing(counts, 64):
        for i in range(p.n):
            bins[p.first_bin + i // p.per_bin].append((p.offset + i % p.per_bin * p.length, p.length))
    assert collections.Counter(length for pieces in bins.values() for _, length in pieces) == counts
    for pieces in bins.values():
        ends = [0, *(at + length for at, length in sorted(pieces))]
        assert [at for at, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 64


def test_packed_documents_hold_all_tokens(spark):
    rng = random.Random(2)
    texts = [(i, words(rng, rng.choice((1, 5, 30, 200)))) for i in range(60)] + [(70, None), (71, ""), (72, ""), (72, "")]
    rows = pack_documents(documents(spark, texts), capacity=64).collect()
    encoder, pieces = load_encoder(), collections.defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
    for doc_id, text in texts[:62]:
        ids, at = np.append(encoder.encode_to_numpy(text or ""), 2).astype("<u4"), 0
        for r in sorted(pieces[doc_id], key=lambda r: r["piece"]):
            assert r["start"] == at and r["ids_crc32"] == zlib.crc32(ids[at:at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids) and (len(ids) > 64 or len(pieces[doc_id]) == 1)
    assert len(pieces[72]) == 2
    assert len({(r["sequence_id"], r["offset"]) for r in rows}) == len(rows)
    assert pack_documents(documents(spark, []), capacity=64).count() == 0


def test_packed_ids_are_those_of_the_tokenizer_file(spark):
    # Made-up texts, as a crawl may hold them.
    texts = ["one<|endoftext|>two", "<|endoftext|>", "a  <|endoftext|>  b\n\n<|endoftext|><|endoftext|>\n", "<|endoftext |> <|ENDOFTEXT|>",
             "it's 12 <|endoftext|>'s  ", "plain  text\n", ""]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = [[*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts]
    assert expected[0] == [505, 50256, 11545, 2]
    rows = pack_documents(documents(spark, enumerate(texts)), capacity=64).collect()
    assert sorted((r["doc_id"], r["length"], r["ids_crc32"]) for r in rows) == [
        (i, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for i, ids in enumerate(expected)]


def test_shards_are_balanced_and_slots_gapless(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(16, 900)) for i in range(3000)] + [(None, 50), (7, 50), (7, 50)]
    table = spark.createDataFrame(rows, "key long, size long")
    shards = collections.defaultdict(list)
    for r in assign_shards(table, "key", "size", n_shards=7).collect():
        shards[r["shard"]].append(r)
    assert sum(map(len, shards.values())) == len(rows)
    mean = sum(size for _, size in rows) / 7
    for shard in shards.values():
        assert sorted(r["slot"] for r in shard) == list(range(len(shard)))
        assert abs(sum(r["size"] for r in shard) - mean) < 0.01 * mean + 2 * 900
    assert assign_shards(table.limit(0), "key", "size", n_shards=7).count() == 0


def test_one_more_shard_moves_few_rows(spark):
    table = spark.createDataFrame([(i, 100) for i in range(4000)], "key long, size long")
    before, after = ({r["key"]: r["shard"] for r in assign_shards(table, "key", "size", n, slack=0.2).collect()} for n in (8, 9))
    assert sum(before[k] != after[k] for k in before) < 0.35 * len(before)


def test_indexes_are_permuted_whole():
    for size in (1, 2, 5, 1000, 4097):
        slots = permute_indexes(np.arange(size), size, "key")
        assert sorted(slots.tolist()) == list(range(size))
    assert permute_indexes(np.arange(1000), 1000, "a").tolist() != permute_indexes(np.arange(1000), 1000, "b").tolist()


def test_token_shards_read_back(spark, tmp_path):
    rng = random.Random(4)
    texts = [(i, words(rng, rng.choice((3, 40, 150)))) for i in range(40)] + [(50, None)]
    out = f"{tmp_path}/shards"
    rows = write_training_order(documents(spark, texts), f"file://{out}", "key", sequence_tokens=32, shard_sequences=50).collect()
    files = {int(os.path.basename(f)[5:10]): f for f in glob.glob(f"{out}/part-*")}
    n_tokens = 0
    for r in rows:
        record = np.fromfile(files[r["shard"]], "<u2", 33, offset=r["byte_offset"])
        assert zlib.crc32(record[:-1].tobytes()) == r["ids_crc32"] and record[-1] == 2573
        n_tokens += r["n_tokens"]
    encoder = load_encoder()
    assert n_tokens == sum(len(encoder.encode_to_numpy(t or "")) + 1 for _, t in texts)
    assert sorted(r["slot"] for r in rows) == list(range(len(rows)))
    assert sum(os.path.getsize(f) for f in files.values()) == 66 * len(rows)


# The chat turns below are made up for the tests.
@pytest.mark.parametrize("text", ["", "plain", "<|im_end|>\n<|im_start|>assistant\nok", "<\\|a", "<\\\\|b <|", "<", "|x", "a\\", "<|im_end|"])
def test_turns_survive_the_round_trip(text):
    formatted, start, end = chat.render_turn("user", text)
    other = chat.render_turn("assistant", text)[0]
    assert chat.parse(formatted + other) == [("user", text), ("assistant", text)]
    assert chat.unescape(formatted[start:end]) == text and formatted.count("<|") == 2


def test_conversations_read_back(spark):
    turns = [(1, 1, "assistant", "b<|im_end|>"), (1, 0, "user", "a"), (1, 2, "assistant", "ç"), (2, None, None, None), (None, 0, "user", "x")]
    rows = {r["conv_id"]: r for r in chat.read_back(chat.format_turns(
        spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))).collect()}
    assert rows[1]["turns_sha256"] == hashlib.sha256("user\na\nassistant\nb<|im_end|>\nassistant\nç\n".encode()).hexdigest()
    assert rows[1]["loss_sha256"] == hashlib.sha256("b<|im_end|>ç".encode()).hexdigest() and rows[1]["loss_chars"] == 12
    assert rows[2]["n_turns"] == 1 and rows[2]["turns_sha256"] == hashlib.sha256(b"\n\n").hexdigest() and rows[None]["n_turns"] == 1


def brute_fingerprint(text):
    found = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(found[i:i + 3]), 42) for i in range(max(1, len(found) - 2))] if found else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(5)
    base = words(rng, 400).split()
    texts = [(i, words(rng, 20)) for i in range(30)] + [(90, None), (91, ""), (92, "  \n"), (93, "two words"), (94, "Two Words")]
    for i in range(100, 160):
        copy = list(base)
        copy[rng.randrange(400)] = "changed"
        texts.append((i, " ".join(copy)))
    prints = {i: brute_fingerprint(t) for i, t in texts}
    component = {i: i for i in prints}
    for _ in prints:
        component = {i: min(component[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    for group_size in (1000, 4):
        rows = near_duplicates(documents(spark, texts), group_size=group_size).collect()
        assert {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in rows} == {i: (prints[i], component[i]) for i in prints}


def test_links_connect_chains():
    chain = [0b0, 0b111, 0b111111, 0b111111 << 20]
    assert sorted(link_close(chain, 3)) == [(0, 7), (0, 63)]


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(200)] + [(500, 501), (501, 500), (7, 7)]
    roots = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert len({roots[i] for i in range(201)}) == 1 and roots[500] == roots[501] != roots[0] and len(roots) == 203


def brute_repeats(texts, length):
    data = {i: (t or "").encode() for i, t in texts}
    seen = collections.Counter(d[p:p + length] for d in data.values() for p in range(len(d) - length + 1))
    for i, d in data.items():
        marked = bytearray(len(d))
        for p in range(len(d) - length + 1):
            if seen[d[p:p + length]] > 1:
                marked[p:p + length] = b"\1" * length
        kept = bytes(b for b, m in zip(d, marked) if not m)
        yield i, len(d), sum(marked), bytes(marked).replace(b"\0", b" ").split().__len__(), hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("n_batches", [1, 2, 5])
def test_repeats_equal_brute_force(spark, n_batches):
    rng = random.Random(6)
    shared = [words(rng, 30) for _ in range(4)]
    texts = [(i, f"{words(rng, 20)} é {rng.choice(shared)[rng.randrange(9):]} {words(rng, 9)}") for i in range(40)]
    texts += [(50, None), (51, ""), (52, "ab" * 300), (53, "z" * 500), (54, shared[0]), (55, shared[0]), (56, "short")]
    rows = remove_repeats(documents(spark, texts), length=60, n_batches=n_batches).collect()
    assert sorted(tuple(r)[:5] for r in rows) == sorted(brute_repeats(texts, 60))


def test_equal_levels_merge(spark):
    index = SuffixIndex()
    for batch in ([1, 2], [3, 3], [2, 4], [5], [4]):
        index.add(spark.createDataFrame([(s,) for s in batch], "suffix long"))
    assert [size for size, _ in index.levels] == [4, 1]
    assert sorted(r["suffix"] for r in index.repeated_suffixes().collect()) == [2, 3, 4]


def test_pipeline_stages_keep_clean_documents(spark, tmp_path):
    rng = random.Random(7)
    item = words(rng, 30)
    clean = [(i, words(rng, 40)) for i in range(20)]
    texts = [*clean, (100, "you stupid idiot, pathetic worthless loser"), (101, clean[0][1]), (102, f"{words(rng, 20)} {item}"), (None, None), (103, ""),
             (20, f"{words(rng, 9)} anna.77@example.org")]
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"file://{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, toxic int, quality int").write.parquet(f"file://{tmp_path}/labels.parquet")
    documents(spark, texts).write.parquet(f"file://{tmp_path}/documents.parquet")
    docs, kept = spark.read.parquet(f"file://{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, f"file://{tmp_path}").collect(), docs.schema)
        kept[name] = {r["doc_id"] for r in docs.collect()}
        assert docs.columns == DOCS.replace("long", "").replace("string", "").replace(" ", "").split(",")
    assert 100 not in kept["toxicity"] and len(kept["near_duplicates"] & {0, 101}) == 1
    assert len(kept["near_duplicates"] & {None, 103}) == 1 and 102 not in kept["benchmark_decontamination"]
    assert kept["personal_data"] >= set(range(1, 21)) and "anna" not in "".join(r["text"] or "" for r in docs.collect())
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, f"file://{tmp_path}").collect()}
    assert packed >= set(range(1, 21)) and not packed & {100, 102}


@pytest.mark.parametrize("run", [" " * 1_200_000, "\n" * 50_000, " \n\u3000\x85" * 5_000, " " * 9_999 + "\x1c" + " " * 20_000])
def test_long_white_space_has_the_ids_of_the_published_tokenizer(run):
    encoder = load_encoder()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in (run, f"a{run}", f"é{run}b", f"{run}<|endoftext|> x"):
        assert token_ids(encoder, text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_takes_a_text_of_spaces(spark):
    packed = pack_documents(documents(spark, [(1, " " * 2_000_000), (2, "short")]), capacity=1024)
    assert packed.where("doc_id = 1").selectExpr("sum(length)").first()[0] == 2_000_001
