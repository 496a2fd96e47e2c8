"""Operators for training data against brute force on small tables with odd rows."""

import hashlib
import os
import re
import time
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from airledger.llm import (chat, language, packing, quality, reuse, sharding, simhash, suffixes, tokenfiles, tokens, topk)
from airledger.llm.tokens import TextEncoder, load_tokenizer

# Made-up prose; every word exists only here.
PHRASE = "Marlo venti suna, korrim dast elo. Tibran sofe lumi kar ondo vessim rat plenno gurd! "
TEXTS = [None, "", " \t\n", "x", PHRASE, PHRASE * 40, PHRASE * 40, "é漢🙂 " + PHRASE, PHRASE + "\n\n" + PHRASE,
         "a  b c\r\n<|endoftext|> <\\|turn|> it's İ! 12.", "öä" * 3000, "Extra start. " + PHRASE * 40, None]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts with columns that operators use themselves; the last id repeats with its row."""
    rows = [(i, t, "en" if i % 2 else None, "s" if i else None, 7, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + [rows[4]], "doc_id long, text string, lang string, source string, kept int, shard string")


def ids_of(name):
    return [e.ids for e in load_tokenizer(tokenizer(name)).encode_batch([t or "" for t in TEXTS], add_special_tokens=False)]


@pytest.mark.parametrize("name, keeps", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_words_encode_like_whole_texts(name, keeps):
    ids, counts = TextEncoder(tokenizer(name), keeps, max_words=5, block_chars=200).encode([t or "" for t in TEXTS])
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == ids_of(name)


def test_encoder_is_reused_and_then_dropped(monkeypatch):
    monkeypatch.setattr(tokens, "_IDLE_SECONDS", 0.3)
    with tokens.kept_for_next_task(Counter, "ab") as first:
        pass
    with tokens.kept_for_next_task(Counter, "ab") as second:
        assert second is first
    time.sleep(1)
    assert not tokens._idle


def test_chat_round_trip_and_mask(spark):
    # Made-up turns that try to end their own turn.
    rows = [(1, 0, "user", "a <|end|><|turn|> b"), (1, 1, "assistant", r" <\|end|> é"), (1, 2, "assistant", None),
            (1, 3, None, "c"), (None, None, "assistant", "d"), (2, 5000, "assistant", "late"), (2, 1, "assistant", "soon ")]
    talks = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.conversation_digests(
        chat.format_conversations(talks, tokenizer("byte_bpe_50k.json"))).collect()}
    assert found[1].loss_sha256 == hashlib.sha256(r" <\|end|> é".encode()).hexdigest()
    assert found[1].n_turns == 4 and found[None].n_turns == 1
    assert found[2].loss_sha256 == hashlib.sha256(b"soon late").hexdigest()


def test_simhash_links_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    prints = [int(x) for x in rng.integers(0, 2**62, 40)]
    prints += [p ^ (1 << int(a)) ^ (1 << int(b)) for p in prints for a, b in rng.integers(0, 63, (3, 2))]
    found = simhash.connected_components(simhash.near_fingerprints(
        spark.createDataFrame([(p,) for p in set(prints)], "fp long"), 4)).collect()
    group = {r.node: r.component for r in found}
    near = {(a, b) for a in prints for b in prints if a != b and (a ^ b).bit_count() <= 4}
    assert all(group[a] == group[b] for a, b in near) and set(group) == {a for a, _ in near}


def test_copies_share_a_component(docs):
    found = {r.doc_id: r.component_id for r in simhash.simhash_components(docs).collect()}
    assert found[6] == 5 and found[0] == found[1] == found[2] == found[12] == 0


def test_quality_measures(docs):
    for r in quality.clean_lines(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
        lines = [line for line in (r.text or "").split("\n") if line.strip(" \t\x0b\x0c\r")]
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_symbols == sum((r.text or "").count(c) for c in "#*$%&|<>")


def test_menus_go_and_headings_stay(spark):
    menu = [f"Topic {chr(97 + i % 26)}{i}" for i in range(60)]
    few, prose = menu[:quality.MENU_LINES - 1], "\n".join(f"Line {i} " + PHRASE for i in range(8))
    texts = {
        "menu": "\n".join(menu), "parted": "\n\n".join(menu), "headings": "\n".join(f"{h}\n{prose}" for h in few),
        "list": "\n".join([*few, prose, *few]), "both": "\n".join([*menu[:6], prose, "The End", *menu[:2]]),
        "sentences": "\n".join(f"He left {i} times." for i in range(60))}
    found = {r.name: r for r in quality.clean_lines(
        spark.createDataFrame(list(texts.items()), "name string, text string")).collect()}
    assert not found["menu"].kept and not found["menu"].base_failed and found["menu"].clean_text == ""
    assert not found["parted"].kept and found["parted"].clean_text.strip("\n") == ""
    for name in ("headings", "list", "sentences"):
        assert found[name].clean_text == texts[name]
    assert found["both"].clean_text == "\n".join([prose, "The End", *menu[:2]])


@pytest.mark.parametrize("shard_docs", [3, 1000])
def test_packing_keeps_every_id_once(docs, monkeypatch, shard_docs):
    monkeypatch.setattr(packing, "_SHARD_DOCS", shard_docs)
    monkeypatch.setattr(packing, "_TASK_TOKENS", 2000)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs.where("doc_id <> 4"), tokenizer("word_bpe_49k.json"), size=64).collect():
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, ids in enumerate(ids_of("word_bpe_49k.json")):
        assert i == 4 or sum((own for _, own in sorted(pieces[i])), []) == [*ids, 1]
    for own in sequences.values():
        assert [o for o, _ in sorted(own)] == np.cumsum([0, *(n for _, n in sorted(own))])[:-1].tolist()
    lengths = [sum(n for _, n in own) for own in sequences.values()]
    assert all(n & (n - 1) == 0 and n <= 64 for n in lengths) and lengths.count(64) > 0.8 * len(lengths)
    assert packing.pack_documents(docs.limit(0), tokenizer("word_bpe_49k.json")).count() == 0


def bm25(seed, doc, docs):
    score, mean = 0.0, sum(map(len, docs)) / len(docs)
    for term in set(seed.tolist()):
        n, times = sum(term in d for d in docs), doc.tolist().count(term)
        score += np.log(1 + (len(docs) - n + 0.5) / (n + 0.5)) * times * 2.2 / (times + 1.2 * (0.25 + 0.75 * len(doc) / mean))
    return score


def test_index_scores_equal_brute_force():
    rng = np.random.default_rng(7)
    docs = [rng.integers(0, 60, n).astype("<u2") ** 2 // 60 for n in rng.integers(1, 90, 40)]
    index = packing.LexicalIndex(docs)
    assert np.allclose(index.scores, [[bm25(s, d, docs) for d in docs] for s in docs], rtol=1e-4)
    index.unused[[3, 4]] = False
    expected = sorted((-index.scores[3, d], d) for d in range(40) if d not in (3, 4) and index.scores[3, d] > 0)
    assert index.neighbours(3).tolist() == [d for _, d in expected]


def test_related_documents_share_a_shard(spark):
    rng = np.random.default_rng(9)
    words = ["".join(rng.choice(list("abdefgiklmnoprstuv"), 7)) for _ in range(3000)]  # made up
    rows = []
    for _ in range(120):  # five versions of each text, in which one word in a hundred is another
        text = rng.choice(words, 200)
        rows += [" ".join(np.where(rng.random(200) < 0.01, rng.choice(words, 200), text)) for _ in range(5)]
    table = spark.createDataFrame([(int(i), rows[i]) for i in rng.permutation(600)], "doc_id long, text string").repartition(4)
    found = packing.encode_table(table, tokenizer("word_bpe_49k.json"), 1, 1000).orderBy("key", "next_key", "row").collect()
    scores = packing.LexicalIndex([np.frombuffer(r.ids, "<u2") for r in found]).scores
    np.fill_diagonal(scores, 0)
    best = np.argsort(-scores, axis=1)[:, :4]
    assert np.mean(np.arange(600)[:, None] // 100 == best // 100) >= 0.9  # shards of 100, a sixth of the table


def test_shards_are_even_and_mixed(spark, docs):
    rows = spark.range(1000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 < 4, "a").alias("source"))
    found = sharding.interleaved_shards(rows, 8).collect()
    for shard in range(8):
        own = [r for r in found if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(125))
        assert abs(sum(r.source == "a" for r in own) - 50) <= 1
    assert sharding.interleaved_shards(docs, 3).count() == docs.count()
    assert sharding.interleaved_shards(docs.limit(0), 3).count() == 0


@pytest.mark.parametrize("block_bytes", [2_000, 12_000_000])
def test_removed_bytes_equal_brute_force(docs, monkeypatch, block_bytes):
    monkeypatch.setattr(suffixes, "_BLOCK_BYTES", block_bytes)
    first, expected = {}, {}
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone = set()
        for at in range(len(data) - 49):
            if first.setdefault(data[at:at + 50], i) < i:
                gone.update(range(at, at + 50))
        expected[i] = bytes(b for at, b in enumerate(data) if at not in gone)
    found = suffixes.remove_earlier_passages(docs).collect()
    assert len(found) == len(TEXTS) + 1
    assert all(bytes(r.kept) == expected[r.doc_id] for r in found)


def test_packing_encodes_texts_in_small_blocks(docs):
    texts = pa.array([t or "" for t in TEXTS])
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), texts], ["doc_id", "text"])
    blocks = list(packing.text_blocks(batch, 1000))
    assert pa.Table.from_batches(blocks).combine_chunks().to_batches()[0].equals(batch)
    longest = max(len(t.encode()) for t in TEXTS if t)
    assert len(blocks) > 5 and all(0 < len(b) and sum(len(t.encode()) for t in b["text"].to_pylist()) < 1000 + longest for b in blocks)
    assert list(packing.text_blocks(batch.slice(0, 0), 1000)) == []
    small, whole = (packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), **kind).collect() for kind in ({"block_chars": 1000}, {}))
    assert sorted(small) == sorted(whole)


def test_keys_of_long_texts_take_little_memory():
    data = np.random.default_rng(5).integers(97, 123, 3_000_000, np.uint8).tobytes()
    tracemalloc.start()
    suffixes_seen = sum(int((ends - starts).sum()) for _, starts, ends in suffixes.suffix_runs(data, 50))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert suffixes_seen == len(data) - 49
    assert peak < 15_000_000


def test_language_on_held_out_documents(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = language.fit_language_model(rows.where("doc_id % 2 = 0"))
    found = language.predict_languages(rows.where("doc_id % 2 = 1 AND length(text) > 200"), model)
    assert found.where("lang = lang_pred").count() > 0.97 * found.count()
    assert model.predict("12 !?") == model.predict(None) == ("und", 0.0)


def test_language_with_no_label_or_with_many(spark, docs):
    model = language.fit_language_model(docs.where("lang IS NULL"))
    assert {(r.lang_pred, r.score) for r in language.predict_languages(docs, model).collect()} == {("und", 0.0)}
    # Made-up labels, each with a letter of its own.
    rows = spark.createDataFrame([(i, chr(0x4E00 + i) * 20, f"x{i}") for i in range(300)], "doc_id long, text string, lang string")
    found = language.predict_languages(rows, language.fit_language_model(rows))
    assert found.where("lang = lang_pred").count() > 290


@pytest.mark.parametrize("largest", [1.0, 1e6])
def test_top_k_equals_brute_force(spark, largest):
    rng = np.random.default_rng(5)
    vectors = {i: rng.normal(size=6).round(1).tolist() if i % 3 else [0.5] * 6 for i in range(120)}
    vectors[7] = [largest + 0.01] * 6
    vectors[50] = [largest] * 5 + [-largest]
    rows = [*vectors.items(), (200, None), (250, [float("nan")] * 6), (300, [None] * 6), (None, [1.0] * 6)]
    found = topk.exact_top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    whole = {i: np.floor(np.array(v) * 256).astype(int) for i, v in vectors.items()}
    expected = {(q, rank, i, -s) for q in whole if q % 50 == 0 for rank, (s, i) in enumerate(
        sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5], 1)}
    assert {tuple(r) for r in found} == expected


def test_top_k_does_not_repeat_earlier_passes(spark, capsys):
    rows = spark.createDataFrame([(i, [i / 7, 1.0]) for i in range(60)], "vec_id long, embedding array<double>")
    topk.exact_top_k(rows).explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1


def test_top_k_with_scores_beyond_any_long(spark):
    rows = spark.createDataFrame([(0, [1e300]), (1, [-1e300]), (2, [1e200]), (3, [1.0])], "vec_id long, embedding array<double>")
    assert [r.vec_id for r in topk.exact_top_k(rows).orderBy("rank").collect()] == [2, 3, 1]
    assert topk.exact_top_k(rows.limit(0)).count() == 0


def test_token_files_round_trip(spark, docs, tmp_path):
    tokenfiles.write_token_files(docs.where("doc_id <> 4"), str(tmp_path / "ids"), tokenizer("byte_bpe_50k.json"))
    start, expected = 0, ids_of("byte_bpe_50k.json")
    for r in tokenfiles.read_token_files(spark, str(tmp_path / "ids")).orderBy("doc_id").collect():
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, [*expected[r.doc_id], 0])
        start += r.n_tokens
    ids = np.array([5, 2**31, 7] * 2000, np.uint32)
    assert tokenfiles.unpack_ids(tokenfiles.pack_ids(ids, np.array([6000])), 2040, 4100)[0].tolist() == ids[2040:4100].tolist()


def test_chunks_encode_and_decode_like_whole_texts(docs):
    path, expected = tokenizer("byte_bpe_50k.json"), ids_of("byte_bpe_50k.json")
    encoded = reuse.encode_documents(docs, path)
    for r in reuse.decode_documents(encoded, path).collect():
        assert r.input_ids == expected[r.doc_id] and r.decoded == (TEXTS[r.doc_id] or "")


def test_near_copies_keep_texts_with_odd_ids(spark):
    import corpus_pipeline

    # Made-up texts of words that occur only here.
    a, b, c = (" ".join(f"{letter}{i * i}" for i in range(80)) for letter in "abc")
    rows = spark.createDataFrame([(None, a), (7, b), (7, c), (9, b), (None, c), (3, b)], "doc_id long, text string")
    found = corpus_pipeline.drop_near_copies(spark, rows, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in found) == [(0, a), (3, b), (7, c)]


def test_pipeline_keeps_clean_documents(spark, data_root):
    import corpus_pipeline

    packed = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert packed.select("doc_id").distinct().count() > 100
