"""Corpus operators against plain re-derivations on small made-up rows, odd ones included."""

import hashlib
import math
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tickframe.llm import decontamination, language_model, mixing, quality, repeats, sentences, sharding, simhash, vectors, warc

WORDS = [f"w{k}" for k in range(400)]


def made_up_texts(n=120, seed=1):
    """Made-up documents: random words, exact and near copies, shared passages, and odd rows."""
    rng = np.random.default_rng(seed)
    text = lambda k: " ".join(rng.choice(WORDS, k))
    passage = ". ".join(text(12) for _ in range(6)) + ". "
    texts = []
    for k in range(n):
        one = ". ".join(text(int(rng.integers(3, 15))) for _ in range(int(rng.integers(1, 12)))) + "."
        texts.append({0: passage + one, 1: texts[-1] if texts else one, 2: (texts[-1] if texts else one) + " end"}.get(k % 7, one))
    return [*texts, None, "", "  \n", "A", "a", "x" * 5000, "é ü " * 40]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, f"s{k % 3}" if k % 11 else None, "clash") for k, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def groups(links, nodes):
    """Smallest reachable node of every node."""
    found = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def test_near_duplicates_match_all_pairs(docs, empty):
    got = {row.doc_id: row for row in simhash.near_duplicates(docs, width=4, radius=4).collect()}
    prints = {}
    for row in docs.collect():
        words = (row.text or "").encode().lower().split()
        runs = [b" ".join(words[k : k + 4]) for k in range(max(len(words) - 3, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
        prints[row.doc_id] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    want = groups(links, prints)
    assert {k: (row.fingerprint, row.component_id) for k, row in got.items()} == {k: (f"{prints[k]:016x}", want[k]) for k in prints}
    assert simhash.near_duplicates(empty, width=4, radius=4).count() == 0


def test_bit_planes_find_all_close_pairs():
    rng = np.random.default_rng(0)
    base = rng.integers(0, 1 << 63, 20, np.uint64)
    prints = np.concatenate([base, *[base ^ (np.uint64(1) << rng.integers(0, 64, 20, np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 20, np.uint64)) for _ in range(6)]])
    at = np.arange(len(prints))
    for radius in (0, 1, 3, 4, 7):
        got = {(int(a), int(b)) for one, other in simhash.close_pairs(prints, at + 1, np.full(len(at), len(at)), radius) for a, b in zip(one, other)}
        assert got == {(a, b) for a in range(len(at)) for b in range(a + 1, len(at)) if int(prints[a] ^ prints[b]).bit_count() <= radius}


def test_large_buckets_are_compared_tile_by_tile(docs, monkeypatch):
    want = sorted(tuple(row) for row in simhash.near_duplicates(docs, width=4, radius=4).collect())
    monkeypatch.setattr(simhash, "TILE", 3)
    assert sorted(tuple(row) for row in simhash.near_duplicates(docs, width=4, radius=4).collect()) == want


def test_shards_hold_whole_groups_and_near_equal_bytes(docs, empty):
    rows = sharding.shard_documents(docs, shards=5).join(docs.select("doc_id", "text"), "doc_id").collect()
    assert len(rows) == docs.count()
    of_text, slots, loads = defaultdict(set), defaultdict(list), Counter()
    for row in rows:
        of_text[row.text or ""].add(row.shard)
        slots[row.shard].append(row.slot)
        loads[row.shard] += row.size
        assert row.size == len((row.text or "").encode()) + 16
    assert all(len(shards) == 1 for shards in of_text.values())
    assert all(sorted(taken) == list(range(len(taken))) for taken in slots.values())
    assert max(loads.values()) - min(loads.values()) < 0.1 * max(loads.values())
    assert sharding.shard_documents(empty, shards=5).count() == 0


def test_mix_meets_its_targets(docs, empty):
    rows = mixing.mix_sources(docs, shares=[5, 2, 1], budget=1.5, most=2).join(docs.select("doc_id", "text", "source"), "doc_id").collect()
    sizes, taken, target, longest = Counter(), Counter(), {}, 0
    for row in rows:
        assert row.size == len((row.text or "").split()) and row.taken in (0, row.size, 2 * row.size)
        sizes[row.source] += row.size
        taken[row.source] += row.taken
        target[row.source], longest = row.target, max(longest, row.size)
    names = sorted(filter(None, sizes)) + [None]
    share, left, open_ = dict(zip(names, [5, 2, 1, 5])), 1.5 * sum(sizes.values()), set(names)
    want = {}
    while over := {s for s in open_ if left * share[s] / sum(share[o] for o in open_) > 2 * sizes[s]}:
        want |= {s: 2 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)
        open_ -= over
    want |= {s: left * share[s] / sum(share[o] for o in open_) for s in open_}
    assert {s: pytest.approx(want[s]) for s in names} == target
    assert all(abs(taken[s] - target[s]) <= longest for s in names)
    assert mixing.mix_sources(empty, shares=[1], budget=1, most=2).count() == 0


def test_repeated_bytes_match_all_strings(docs, empty):
    rows = [(row.doc_id, (row.text or "").encode()) for row in docs.collect()]
    first = {}
    for k, text in rows:
        for p in range(len(text) - 49):
            first.setdefault(text[p : p + 50], k)
    want = {}
    for k, text in rows:
        gone = {q for p in range(len(text) - 49) if first[text[p : p + 50]] < k for q in range(p, p + 50)}
        want[k] = (len(text), len(gone), sum(q - 1 not in gone for q in gone), hashlib.sha256(bytes(c for q, c in enumerate(text) if q not in gone)).hexdigest())
    got = repeats.digests(repeats.remove_repeats(docs, length=50)).collect()
    assert {row[0]: tuple(row[1:]) for row in got} == want
    assert repeats.remove_repeats(empty, length=50).count() == 0


def test_later_copies_of_sentences_go(spark, empty):
    passage = "One made up sentence here. Another follows it now. A third ends this."
    rows = [(1, f"Start of one. {passage}"), (2, f"{passage} Rest of two."), (3, "Nothing is shared. Not here. Nor there."), (4, None), (5, f"{passage} {passage}")]
    got = {row.doc_id: row for row in sentences.remove_repeated_sentences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].text == rows[0][1] and got[3].text == rows[2][1] and got[4].text is None
    assert got[2].text == "Rest of two." and got[2].removed == [0, 1, 2]
    assert got[5].text == ""
    assert sentences.remove_repeated_sentences(empty).count() == 0


def test_long_passages_go_however_their_sentences_lie(spark):
    # Made-up texts that share a passage in mid-text: of two sentences, of one, and of none that is whole.
    rng = np.random.default_rng(8)
    noise = lambda n: " ".join(rng.choice(WORDS, n))
    rows, shared = [], []
    for k, stops in enumerate([(27,), (), (20, 41), ()] * 10):
        words = [f"p{k}x{j}" + "." * (j in stops) for j in range(50 if k % 4 == 3 else 55)]
        shared.append(words)
        rows += [(2 * k, f"{noise(30)} {' '.join(words)} {noise(20)}. {noise(9)}."), (2 * k + 1, f"{noise(8)}. {noise(14)} {' '.join(words).upper()} {noise(33)}")]
    twice = " ".join(f"q{j}" for j in range(60))
    rows += [(1000, f"{twice} {noise(5)} {twice}"), (1001, "same " * 45)]
    got = {row.doc_id: row.text for row in sentences.remove_repeated_sentences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for k, words in enumerate(shared):
        assert got[2 * k] == rows[2 * k][1]
        before, after = rows[2 * k + 1][1].split(" ".join(words).upper())
        assert got[2 * k + 1].startswith(before) and got[2 * k + 1].endswith(after.strip())
        assert got[2 * k + 1].count(f"P{k}X") <= len(words) - 40
        assert all(f"P{k}X{j}" not in got[2 * k + 1].replace(".", "").split() for j in range(10, len(words) - 10))
    assert got[1000].startswith(twice) and got[1000].count("q") <= 60 + 20
    assert got[1001] == rows[-1][1]


def test_benchmark_items_are_found_whole(spark, docs, empty):
    rng = np.random.default_rng(5)
    items = [(k, " ".join(rng.choice(WORDS, size))) for k, size in enumerate((8, 20, 45, 130, 3))] + [(9, None)]
    noise = lambda n: " ".join(rng.choice(WORDS, n))
    rows = [(k, f"{noise(3000)} {text.upper()}, {noise(500)}") for k, text in items if text] + [(20, noise(2000)), (21, None), (22, "")]
    table = lambda rows, name: spark.createDataFrame(rows, f"{name} long, text string")
    got = decontamination.contained_items(table(rows, "doc_id"), table(items, "item_id"), block=2).collect()
    assert {tuple(row) for row in got} == {(k, k, 1.0) for k in range(5)}
    assert decontamination.contained_items(empty, table(items, "item_id")).count() == 0
    assert decontamination.contained_items(docs, table(items, "item_id").where("false")).count() == 0


def test_quality_is_learned_from_labels(spark, empty):
    # Made-up documents: bad ones hold one of a few words that good ones never use.
    rng = np.random.default_rng(3)
    bad = rng.random(1200) < 0.3
    rows = [(k, " ".join([*rng.choice(WORDS, 40), *(rng.choice(["junk", "spam"], 2) if b else [])]), f"h{k % 5}", None) for k, b in enumerate(bad.tolist())]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(k, not b) for k, b in enumerate(bad.tolist()) if k % 2], "doc_id long, good boolean")
    scored = quality.classify(table, labels).collect()
    held_out = [(row.quality_score >= 0.5) == (not bad[row.doc_id]) for row in scored if row.doc_id % 2 == 0]
    assert np.mean(held_out) > 0.98
    nothing = quality.classify(table.withColumn("text", F.lit(None).cast("string")), labels.where("false"))
    assert {round(row.quality_score, 6) for row in nothing.collect()} == {0.5}
    assert quality.classify(table.where("false"), labels).count() == 0


def test_vectors_link_like_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(300, 16))
    rows = np.concatenate([base, base[:60] + rng.normal(size=(60, 16)) * 0.2, base[:5], base[:1] + rng.normal(size=(40, 16)) * 0.1])
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], [float("inf")] + [1.0] * 15]
    table = spark.createDataFrame([(k, v) for k, v in enumerate([*rows.tolist(), *odd])], "vec_id long, embedding array<double>")
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    want = groups([(int(a), int(b)) for a, b in zip(*np.nonzero(near))], range(len(rows) + len(odd)))
    got = {row.vec_id: row for row in vectors.near_vectors(table).collect()}
    links = [*near.sum(1).tolist(), *[0] * len(odd)]
    assert sum(row.n_links for row in got.values()) >= 0.95 * sum(links)
    assert all(row.n_links <= links[k] for k, row in got.items())
    assert np.mean([row.component_id == want[k] for k, row in got.items()]) >= 0.95
    assert vectors.near_vectors(table.where("false")).count() == 0


def test_archives_give_back_every_page(spark, tmp_path):
    rows = [(1, "http://a.example/x y", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (5, "u", "z" * 70000), (6, "u", "WARC/1.1\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    raw = warc.write_archives(pages, f"file://{tmp_path}/raw")
    whole = warc.normalise_archives(raw, f"file://{tmp_path}/raw", f"file://{tmp_path}/records")
    got = {row.page_id: row for row in warc.read_archives(whole, f"file://{tmp_path}/records").collect()}
    assert {k: (row.record_type, row.refers_to) for k, row in got.items()} == {1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None), 6: ("response", None)}
    for k, _, html in rows:
        body = (html or "").encode()
        assert got[k].payload_bytes == len(body)
        assert got[k].payload is None if got[k].refers_to else bytes(got[k].payload) == body


def test_archives_are_spread_over_tasks(spark, tmp_path):
    pages = spark.range(40).selectExpr("id page_id", "concat('http://x/', id) url", "concat('made-up page ', id) html").repartition(4)
    raw = warc.write_archives(pages, f"file://{tmp_path}/raw")
    whole = warc.normalise_archives(raw, f"file://{tmp_path}/raw", f"file://{tmp_path}/records")
    read = warc.read_archives(whole, f"file://{tmp_path}/records")
    assert read.select(F.spark_partition_id()).distinct().count() == raw.count() > 1
    assert read.select("page_id").distinct().count() == 40
    assert warc.read_archives(whole.limit(0), f"file://{tmp_path}/records").count() == 0


def test_addresses_of_archives():
    assert [warc.address(x) for x in ("s3a://b/c", "s3n://b/c", "s3://b/c", "file:///b/s3a://")] == ["s3://b/c"] * 3 + ["file:///b/s3a://"]


def test_merged_counts_lead_to_the_same_chances():
    # Made-up counts: leaving classes together that are never told apart changes no count on a token's way.
    rng = np.random.default_rng(8)
    keys = np.unique(rng.integers(0, 40 * 256, 3000).astype(np.uint64))
    times = rng.integers(1, 9, len(keys))
    own = np.unique(rng.choice(keys, 100))
    contexts = np.unique(own >> np.uint64(8))
    asked = np.isin(keys >> np.uint64(8), contexts)
    merged = language_model._merged(keys[asked], times[asked], own)
    assert len(merged[0]) < asked.sum()
    for key in own.tolist():
        for below in range(9):
            for part in {key >> below, (key >> below) ^ 1 if below < 8 else key >> below}:
                whole = times[keys >> np.uint64(below) == part].sum()
                assert merged[1][merged[0] >> np.uint64(below) == part].sum() == whole


def test_likelihood_by_frequency_and_model(spark, empty):
    # Made-up documents in two vocabularies, so that the words before tell much about the next.
    rng = np.random.default_rng(6)
    rows = [(k, " ".join(rng.choice(WORDS[:150] if k % 2 else WORDS[150:300], 60))) for k in range(600)] + [(600, None), (601, "unseen Words")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {row.doc_id: row for row in language_model.score_texts(table, F.col("doc_id") % 5 != 0).collect()}
    tokens = {k: [*(text or "").lower().split(), "\n"] for k, text in rows}
    counts = Counter(word for k, words in tokens.items() if k % 5 for word in words)
    total = sum(counts.values())
    for k, words in tokens.items():
        assert got[k].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
        assert (got[k].n_tokens, got[k].n_known, got[k].train_tokens) == (len(words), sum(w in counts for w in words), total)
    held_out = [row for k, row in got.items() if k % 5 == 0]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
    assert language_model.score_texts(empty, F.lit(True)).count() == 0


def test_common_contexts_are_spread_over_buckets(spark, monkeypatch):
    # Made-up documents in which every other word is the same.
    rng = np.random.default_rng(11)
    rows = [(k, " ".join(f"the {word}" for word in rng.choice(WORDS[:200], 60))) for k in range(500)]
    tokens, ends = language_model._tokens([text.encode() for _, text in rows])
    keys, trained, known = language_model._keys(tokens, ends), np.ones(len(rows), bool), pa.record_batch([pa.array([1])], ["x"])
    both = np.concatenate([keys, language_model._last_alone(keys)]) >> np.uint64(8)
    contexts, times = np.unique(both, return_counts=True)
    common = contexts[times > len(tokens) // 40]
    parts = language_model._dealt(0, keys, ends, trained, common, 10, known)
    sizes = [len(language_model.unpacked(data.as_py())[0]) for data in parts["data"]]
    assert sum(sizes) == len(tokens) and max(sizes) < 2 * len(tokens) / 10

    table = spark.createDataFrame(rows, "doc_id long, text string")
    score = lambda: language_model.score_texts(table, F.col("doc_id") % 5 != 0).agg(F.sum("score"), F.sum("base_score")).first()
    whole = score()
    monkeypatch.setattr(language_model, "_BUCKET", sum(len(text) for _, text in rows) // 10)
    dealt = score()
    assert dealt[1] == pytest.approx(whole[1]) and dealt[0] == pytest.approx(whole[0], rel=0.03)


def test_contexts_are_told_apart_however_many(spark):
    # Made-up documents over 60,000 words, each of which is always followed by the same one.
    follows = np.random.default_rng(9).permutation(60_000)
    rows = [(k, " ".join(f"v{follows[(k * 97 + j) % 60_000]}" for j in range(300))) for k in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    held_out = language_model.score_texts(table, F.col("doc_id") % 7 != 2).where("not trained").agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert (held_out[0] - held_out[1]) / held_out[2] > 2


def test_items_of_one_or_two_runs_are_always_found(spark):
    rng = np.random.default_rng(10)
    noise = lambda n: " ".join(rng.choice(WORDS, n))
    items = [(k, " ".join(f"i{k}x{j}" for j in range(5 + k % 2))) for k in range(3000)]
    rows = [(k, f"{noise(12)} {text} {noise(12)}") for k, text in items]
    table = lambda rows, name: spark.createDataFrame(rows, f"{name} long, text string")
    got = decontamination.contained_items(table(rows, "doc_id"), table(items, "item_id")).collect()
    assert sorted(tuple(row) for row in got) == [(k, k, 1.0) for k in range(3000)]


def test_documents_without_an_id_pass_through_the_stages(spark, sf0001):
    # Made-up documents, two of them copies; one holds a benchmark item.
    rng = np.random.default_rng(11)
    a, b, c = (" ".join(rng.choice(WORDS, 80)) for _ in range(3))
    table = lambda rows: spark.createDataFrame([(k, text, "s") for k, text in rows], "doc_id long, text string, source string")
    texts = lambda found: sorted(((row.doc_id, row.text) for row in found.collect()), key=str)
    kept = corpus_pipeline.drop_near_duplicates(spark, table([(None, a), (7, a), (None, b), (None, b), (None, c)]), sf0001)
    assert texts(kept) == sorted([(7, a), (None, b), (None, c)], key=str)
    item = spark.read.parquet(f"{sf0001}/benchmark.parquet").where("text is not null").first().text
    assert texts(corpus_pipeline.drop_benchmark_leaks(spark, table([(None, a), (None, f"{b} {item} {c}")]), sf0001)) == [(None, a)]
    assert set(texts(corpus_pipeline.mix(spark, table([(None, a), (None, b), (7, c)]), sf0001))) == {(None, a), (None, b), (7, c)}


def test_documents_without_an_id_lose_only_what_others_hold(spark):
    shared, alone = made_up_texts(3, seed=8)[0], "An unrelated text, " + " ".join(f"x{k}" for k in range(90)) + "."
    docs = spark.createDataFrame([(None, shared), (None, shared), (None, alone), (5, "short.")], "doc_id long, text string")
    bytes_left = sorted(bytes(row.kept).decode() for row in repeats.remove_repeats(docs).collect())
    assert bytes_left == sorted([shared, "", alone, "short."])
    texts_left = sorted(row.text for row in sentences.remove_repeated_sentences(docs).collect())
    assert texts_left == sorted([shared, "", alone, "short."])


def test_short_benchmark_items_are_found_as_a_whole(spark):
    rng = np.random.default_rng(2)
    texts = [" ".join(rng.choice(list("abcdef"), int(rng.integers(0, 12)))) for _ in range(60)] + [None, "A, b! c"]
    items = ["a", "a b", "b c d", "a b c d", "a b c d e f a b", "a b", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.contained_items(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    got = sorted((row.doc_id, row.item_id) for row in found.collect() if row.item_id != 4)
    plain = [f" {(text or '').lower().replace(',', '').replace('!', '')} " for text in texts]
    assert got == sorted((d, k) for d, text in enumerate(plain) for k in (1, 2, 3, 5) if f" {items[k]} " in text)


def test_quality_of_documents_with_clashing_column_names(spark):
    names = ["_id", "_good", "_host", "_path", "_site", "good", "features"]
    docs = spark.createDataFrame([(k, text, "s", "en", *"abcdefg") for k, text in enumerate(made_up_texts(20))], ["doc_id", "text", "source", "lang", *names])
    labels = spark.createDataFrame([(k, k % 2 == 0) for k in range(20)], "doc_id long, good boolean")
    got = quality.classify(docs, labels)
    assert got.columns == [*docs.columns, "quality_score", "site_score"]
    assert got.select(*names).distinct().count() == 1 and got.where("quality_score is null").count() == 0


@pytest.mark.parametrize("rows", [0, 60])
def test_pipeline_runs_from_documents_to_shards(spark, tmp_path, rows):
    # Made-up tables: repeated rows, rows without an id or text, a benchmark leak and an extra column.
    leak = " ".join(f"b{k}" for k in range(30))
    texts = [*made_up_texts(60), f"before {leak} after"]
    docs = [(k if k % 20 else None, text, "en", f"s{k % 3}", 1, "extra") for k, text in enumerate(texts)]
    table = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    table((docs + docs[:5]) if rows else [], "doc_id long, text string, lang string, source string, n_chars long, size string", "documents")
    table([(k, 1, 0) for k in range(40)] if rows else [], "doc_id long, quality int, toxic int", "labels")
    table([(1, leak)], "item_id long, text string", "benchmark")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert bool(found) == bool(rows)
    assert all(row.shard in range(40) for row in found)
    assert len(texts) - 1 not in {row.doc_id for row in found}  # the leak is gone


def test_tree_of_counts_is_held_once():
    # Made-up counts of 100,000 contexts, each followed by three classes.
    keys = np.arange(100_000, dtype=np.uint64).repeat(3) << np.uint64(8) | np.tile(np.array([5, 99, 200], np.uint64), 100_000)
    tracemalloc.start()
    contexts, first, counts, children = language_model._tree(keys, np.ones(len(keys), np.int64))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(contexts) == 100_000 and (counts[first:] == 3).all()
    assert peak < 2 * (counts.nbytes + children.nbytes)
