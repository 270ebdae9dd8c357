"""How likely whole texts are under a language model trained on the corpus by mixing bit predictors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.packing import packed, unpacked
from tickframe.llm.words import word_hashes
from tickframe.runtime import cut_lineage

#: A token's class is a number of this many bits, predicted one by one.
_BITS = 8
_CLASSES = 1 << _BITS
_PREDICTORS = 2
#: Counts of the most frequent tokens go to every task, this many at most; others are joined.
_FREQUENT = 1 << 20
_END = xxhash.xxh64_intdigest(b"\n")
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Text bytes that are cut into tokens at once, and text bytes for each bucket of contexts.
_TOGETHER, _BUCKET = 6_000_000, 4_000_000
#: Bits of the last token of a context, and of the one before it.
_LAST, _EARLIER = 30, 25
#: Tokens after which the weights are moved.
_STRIDE = 1 << 15


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, trained, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte)`` of whole texts.

    Tokens are the words, with A-Z in lower case, and an end. The model learns from the documents for which
    ``train`` holds. ``base_score`` is the log10 probability of the tokens by their frequency alone, each
    count raised by one. ``score`` is the model's: every token has a class of eight bits; several predictors,
    which see different tokens before it, each tell how likely the next bit is; their
    opinions are added as log odds under weights chosen by the bit's place, and the sum is corrected by how
    often such sums came true. Within its class a token has its share of the frequencies, so all chances
    sum to one.

    Every token goes to the bucket of its context. There, what followed each context in all texts to learn from is
    counted, and each text gets back one sum. Counts of very common contexts go to all buckets, and their tokens are
    spread over these, so buckets do not grow with the corpus.

    Weights and corrections are learned in each bucket while reading: a token is scored with those learned from the
    tokens before it. What followed a context is counted without the token itself, so texts to learn from are
    scored like others. Buckets and their order depend on ids and texts alone, so reruns agree. Null texts are
    empty ones and hold only the end. Each of several equal rows is scored by itself.
    Without documents to learn from, all tokens are unknown.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"), F.coalesce(train, F.lit(False)).alias("trained"))
    octets = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = octets // _BUCKET + 1
    words = _common_words(rows, octets, buckets)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _counted(batches, words)

    seen = rows.where("trained").select("text").mapInArrow(count, "context boolean, token long, n long")
    seen = cut_lineage(seen.groupBy("context", "token").agg(F.sum("n").alias("n")))
    counts = seen.where("not context").select("token", "n")
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    mass = np.ones(_CLASSES)  # one for all unknown tokens of a class
    for row in counts.groupBy(F.col("token").bitwiseAND(_CLASSES - 1).alias("class")).agg(F.sum(F.col("n") + 1).alias("mass")).collect():
        mass[row["class"]] += row["mass"]
    (names, times), limit = _frequent(counts)

    common = _common_contexts(seen.where("context"), total // (4 * buckets))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for k, texts in enumerate(_slices(batches)):
            tokens, ends = _tokens(texts["text"].to_pylist())
            starts, sizes = np.append(0, ends[:-1]), np.diff(ends, prepend=0)
            signed = tokens.view(np.int64)
            at, found = _found(names, signed)
            logs = np.zeros(len(tokens))
            logs[found] = np.log(times[at[found]] + 1.0)
            rare = np.add.reduceat(~found, starts, dtype=np.int64)
            others = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(rare)), pa.int32()), pa.array(signed[~found]))
            size = pc.binary_length(texts["text"]).cast(pa.int64())
            known = [texts["id"], texts["trained"], size, pa.array(sizes), pa.array(sizes - rare), pa.array(np.add.reduceat(logs, starts)), others]
            trained = texts["trained"].to_numpy(zero_copy_only=False)
            yield _dealt(TaskContext.get().partitionId() << 32 | k, _keys(tokens, ends), ends, trained, common[0], buckets, pa.record_batch(known, _KNOWN))

    def weigh(parts: pa.Table) -> pa.Table:
        return _weighed(parts, *common, mass)

    piece = "block long, bucket long, data binary, texts binary"
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, trained boolean, octets long, n_tokens long, n_frequent long, logs double, others array<long>, chance double"
    sums = rows.mapInArrow(deal, piece).groupBy("bucket").applyInArrow(weigh, piece)
    scored = sums.groupBy("block").applyInArrow(_gathered, schema)
    scored = cut_lineage(scored.withColumn("row", F.monotonically_increasing_id()))
    rare = scored.select("row", F.explode("others").alias("token")).join(cut_lineage(counts.where(F.col("n") < limit)), "token")
    rare = rare.groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log(F.col("n") + 1.0)).alias("rare_logs"))
    all_logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    ten = F.lit(float(np.log(10)))
    result = (F.col("chance") + all_logs) / ten
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_col),
        "trained",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        ((all_logs - F.col("n_tokens") * float(np.log(total + kinds + 1))) / ten).alias("base_score"),
        result.alias("score"),
        F.when(F.col("octets") > 0, -result * float(np.log2(10)) / F.col("octets")).alias("bits_per_byte"),
    )


#: What is known of a text before its contexts are.
_KNOWN = ["id", "trained", "octets", "n_tokens", "n_frequent", "logs", "others"]


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of ``texts``, and where each text's tokens end."""
    words, counts = word_hashes([text.lower() for text in texts])
    return np.insert(words, np.cumsum(counts), np.uint64(_END)), np.cumsum(counts + 1)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, with about ``_TOGETHER`` bytes of text at once."""
    for batch in batches:
        first = _changes(np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64) // _TOGETHER)
        for start, end in zip(first, np.append(first[1:], len(batch))):
            yield batch.slice(start, end - start)


def _common_words(rows: DataFrame, octets: int, buckets: int) -> np.ndarray:
    """Last tokens of contexts that may be too common for one bucket, by a part of the texts.

    They decide only how counts reach the tokens, not what is counted.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _slices(batches):
            last, times = np.unique(_keys(*_tokens(texts["text"].to_pylist())) >> np.uint64(_EARLIER + _BITS), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(last.view(np.int64), -1)), pa.array(np.append(times, times.sum()))], ["last", "n"])

    part = F.pmod(F.xxhash64("id", "text"), F.lit(int(octets / (_BUCKET + octets / 1000)) + 1)) == 0
    seen = rows.where(part).select("text").mapInArrow(count, "last long, n long").groupBy("last").agg(F.sum("n").alias("n"))
    found = {row["last"]: row["n"] for row in seen.orderBy(F.desc("n"), "last").limit(4 * buckets + 1).collect()}
    total = found.pop(-1, 0)
    return np.array(sorted(last for last, n in found.items() if n * 4 * buckets > total), np.uint64)


def _counted(batches: Iterator[pa.RecordBatch], words: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How often each token occurs, and each class after contexts of common ``words``."""
    for texts in _slices(batches):
        tokens, ends = _tokens(texts["text"].to_pylist())
        keys = _keys(tokens, ends)
        keys = keys[_found(words, keys >> np.uint64(_EARLIER + _BITS))[1]]
        earlier = keys >> np.uint64(_BITS) & np.uint64((1 << _EARLIER) - 1)
        pairs = keys[_found(words >> np.uint64(_LAST - _EARLIER), earlier)[1]]
        for context, values in ((False, tokens), (True, np.concatenate([_last_alone(keys), pairs]))):
            values, times = np.unique(values, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), context)), pa.array(values.view(np.int64)), pa.array(times)], ["context", "token", "n"])


def _common_contexts(seen: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Contexts with more than ``limit`` tokens, in order; the keys of what followed them, and how often."""
    each = seen.groupBy(F.shiftright("token", _BITS).alias("context")).agg(F.sum("n").alias("all"), F.collect_list(F.struct("token", "n")).alias("each"))
    found = each.where(F.col("all") > limit).select(F.inline("each")).toArrow()
    keys, times = _summed(found["token"].to_numpy().view(np.uint64), found["n"].to_numpy())
    contexts = keys >> np.uint64(_BITS)
    return contexts[_changes(contexts)], keys, times


def _frequent(counts: DataFrame) -> tuple[tuple[np.ndarray, np.ndarray], int]:
    """The tokens that occur most often, sorted, with their counts; and the least count among them."""
    levels = counts.groupBy(F.floor(F.log2("n")).alias("level")).count().orderBy(F.desc("level")).collect()
    limit, held = 1 << 62, 0
    for level in levels:  # one row for each power of two
        held += level["count"]
        if held > _FREQUENT:
            break
        limit = 1 << level["level"]
    found = counts.where(F.col("n") >= limit).toArrow()
    order = np.argsort(found["token"].to_numpy())
    return (found["token"].to_numpy()[order], found["n"].to_numpy()[order]), limit


def _found(names: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` among the sorted ``names``, and whether they are there."""
    if not len(names):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(names, wanted), len(names) - 1)
    return at, names[at] == wanted


def _places(ends: np.ndarray) -> np.ndarray:
    """Each token's place in its text."""
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(np.append(0, ends[:-1]), np.diff(ends, prepend=0))


def _keys(tokens: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each token, the last one before it, the one before that, and its class; a text starts without any."""
    place, slots = _places(ends), tokens * _STEP >> np.uint64(64 - _LAST)
    last, earlier = np.zeros((2, len(tokens)), np.uint64)
    last[1:], earlier[2:] = slots[:-1], slots[:-2]
    last[place < 1] = earlier[place < 2] = 0
    return (last << np.uint64(_EARLIER) | earlier >> np.uint64(_LAST - _EARLIER)) << np.uint64(_BITS) | tokens & np.uint64(_CLASSES - 1)


def _last_alone(keys: np.ndarray) -> np.ndarray:
    """The same keys for contexts of only the last token, apart from all others."""
    return np.uint64(1 << 63) | keys >> np.uint64(_EARLIER + _BITS) << np.uint64(_BITS) | keys & np.uint64(_CLASSES - 1)


def _dealt(block: int, keys: np.ndarray, ends: np.ndarray, trained: np.ndarray, common: np.ndarray, buckets: int, known: pa.RecordBatch) -> pa.RecordBatch:
    """The keys of a block's tokens with their texts' numbers, for each bucket; what is ``known`` of the texts goes with the first.

    A bucket is a range of last tokens. After a common one, the pair decides; after a common pair, the place in the text too.
    """
    spread = keys >> np.uint64(_EARLIER + _BITS)
    after = np.flatnonzero(_found(common, _last_alone(keys) >> np.uint64(_BITS))[1])
    pairs = keys[after] >> np.uint64(_BITS)
    places = np.where(_found(common, pairs)[1], _places(ends)[after], 0).astype(np.uint64)
    spread[after] = (pairs + places * _STEP) * _STEP >> np.uint64(64 - _LAST)
    bucket = (spread * np.uint64(buckets) >> np.uint64(_LAST)).astype(np.uint16 if buckets < 1 << 16 else np.int64)
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    keys = keys << np.uint64(1) | trained[text]
    order = np.argsort(keys)
    order = order[np.argsort(bucket[order], kind="stable")]
    first = _changes(bucket[order])
    data = [packed(keys[part], text[part]) for part in np.split(order, first[1:])]
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, known.schema) as stream:
        stream.write_batch(known)
    texts = [sink.getvalue().to_pybytes(), *[None] * (len(first) - 1)]
    columns = [np.full(len(first), block), bucket[order][first].astype(np.int64), pa.array(data, pa.binary()), pa.array(texts, pa.binary())]
    return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["block", "bucket", "data", "texts"])


def _weighed(parts: pa.Table, common: np.ndarray, common_keys: np.ndarray, common_times: np.ndarray, mass: np.ndarray) -> pa.Table:
    """For each block, the sums of its texts' chances in this bucket."""
    opened = [unpacked(data.as_py()) for data in parts["data"]]
    keys = np.concatenate([part[0] for part in opened])
    order = np.argsort(keys, kind="stable")  # quick, since each part is in order
    new = _changes(keys[order])
    distinct, many = keys[order[new]], np.diff(new, append=len(keys))
    back = np.empty(len(keys), np.int32)
    back[order] = np.repeat(np.arange(len(new), dtype=np.int32), many)
    del keys, order

    trained, distinct = (distinct & np.uint64(1)).astype(bool), distinct >> np.uint64(1)
    both = distinct, _last_alone(distinct)
    own, times = _summed(np.concatenate(both), np.tile(many * trained, _PREDICTORS))
    contexts = own >> np.uint64(_BITS)
    here = (times > 0) & ~_found(common, contexts)[1]
    asked = _found(contexts, common_keys >> np.uint64(_BITS))[1]
    shared = _merged(common_keys[asked], common_times[asked], own)
    names, first, *tree = _tree(*_summed(*map(np.concatenate, zip((own[here], times[here]), shared))))
    del own, times, contexts
    nodes = [np.where(found, first + at, 0).astype(np.int32) for at, found in (_found(names, keys >> np.uint64(_BITS)) for keys in both)]
    chance = _mixed((distinct & np.uint64(_CLASSES - 1)).astype(np.int64), trained, many, nodes, tree, mass)
    until = np.cumsum([len(part[0]) for part in opened])
    sums = [np.bincount(part[1], chance[at]).astype(np.float32).tobytes() for part, at in zip(opened, np.split(back, until[:-1]))]
    return pa.table({"block": parts["block"], "bucket": parts["bucket"], "data": pa.array(sums, pa.binary()), "texts": parts["texts"]})


def _gathered(parts: pa.Table) -> pa.Table:
    """A block's texts with their chances, summed up over all buckets."""
    parts = parts.sort_by("bucket")
    known = pa.ipc.open_stream(next(texts for texts in parts["texts"].to_pylist() if texts is not None)).read_all()
    chance = np.zeros(len(known))
    for data in parts["data"]:
        sums = np.frombuffer(data.as_buffer(), np.float32)
        chance[: len(sums)] += sums
    return known.append_column("chance", pa.array(chance))


def _merged(keys: np.ndarray, times: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys and counts, with one for all keys that part from ``own`` at the same node of the bits' tree."""
    if not len(keys):
        return keys, times
    right = np.searchsorted(own, keys)
    apart = np.minimum(keys ^ own[np.maximum(right - 1, 0)], keys ^ own[np.minimum(right, len(own) - 1)])
    below = np.frexp(apart.astype(np.float32))[1]  # bits up to the highest that differs
    node = keys >> np.maximum(below - 1, 0).astype(np.uint64) << np.maximum(below - 1, 0).astype(np.uint64)
    first = _changes(node)
    return node[first], np.add.reduceat(times, first)


def _changes(values: np.ndarray) -> np.ndarray:
    """Where a new value begins."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def _summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    order = np.argsort(keys)
    keys = keys[order]
    first = _changes(keys)
    return keys[first], np.add.reduceat(times[order], first)


def _tree(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, int, np.ndarray, np.ndarray]:
    """Counts summed up over the bits' binary tree of each context: contexts, the first one's node, and all
    nodes' counts and children. Node 0 stands for all that never occurred."""
    # Both tables are made once at their full size; joined from one part for each bit, they would be held twice.
    apart = keys[1:] ^ keys[:-1]
    total = 1 + sum(np.count_nonzero(apart >> np.uint64(k)) + 1 for k in range(_BITS + 1)) if len(keys) else 1
    del apart
    counts, children = np.zeros(total, np.float32), np.zeros((total, 2), np.int32)
    size, node = len(times) + 1, np.arange(1, len(times) + 1, dtype=np.int32)
    counts[1:size] = times
    for _ in range(_BITS):
        above = keys >> np.uint64(1)
        new = np.ones(len(keys), bool)
        new[1:] = above[1:] != above[:-1]
        first = np.flatnonzero(new)
        level = slice(size, size + len(first))
        children[level][np.cumsum(new, dtype=np.int32) - 1, (keys & np.uint64(1)).astype(np.int8)] = node
        times = np.add.reduceat(times, first) if len(first) else times
        counts[level] = times
        keys, node = above[first], np.arange(level.start, level.stop, dtype=np.int32)
        size = level.stop
    return keys, size - len(keys), counts, children


def _inputs(kind: np.ndarray, trained: np.ndarray, nodes: list[np.ndarray], tree: tuple[np.ndarray, np.ndarray], mass: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each place of a class's bits: the place, the tokens' bits, and the predictors' log odds of a one.

    The first input is the log odds by frequency alone, the others are how far each predictor departs from
    them. Tokens to learn from are in the counts, and are taken off.
    """
    plain = np.append(np.zeros(_CLASSES), mass)
    for node in range(_CLASSES - 1, 0, -1):
        plain[node] = plain[2 * node] + plain[2 * node + 1]
    one = plain[1::2] / np.maximum(plain[:_CLASSES], 1)
    one[0] = 0.5  # there is no node 0
    # A predictor starts from eight tokens' worth of what frequency alone tells.
    some, rest, odds = (x.astype(np.float32) for x in (8 * one, 8 * (1 - one), np.log(one / (1 - one))))
    counts, children = tree
    taken = [trained.astype(np.float32)] * _PREDICTORS
    nodes = list(nodes)
    for place in range(_BITS):
        node = (1 << place) | (kind >> (_BITS - place))
        bit = (kind >> (_BITS - 1 - place) & 1).astype(bool)
        inputs = np.empty((_PREDICTORS + 1, len(kind)), np.float32)
        inputs[0] = odds[node]
        ones_before, zeros_before = some[node], rest[node]
        for k, at in enumerate(nodes):
            ones = counts[children[at, 1]]
            zeros = counts[at] - ones
            nodes[k] = children[at, bit.astype(np.int64)]
            ones += ones_before - taken[k] * bit
            zeros += zeros_before - taken[k] * ~bit
            ones /= zeros
            np.log(ones, out=inputs[k + 1])
            inputs[k + 1] -= inputs[0]
        yield place, bit, inputs


_BINS = 33


def _bins(odds: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(odds * 2) + _BINS // 2, 0, _BINS - 1).astype(np.int64)


def _mixed(kind: np.ndarray, trained: np.ndarray, many: np.ndarray, nodes: list[np.ndarray], tree: tuple[np.ndarray, np.ndarray], mass: np.ndarray) -> np.ndarray:
    """The log of each token's chance, but for its frequency. Each stands for ``many``; the weights follow the trained ones read so far."""
    weights = np.tile(np.array([1.0] + [0.6] * _PREDICTORS), (_BITS, 1))
    sums = np.zeros((3, _BITS, _BINS))  # of bits, of chances given, of their variances
    logs = -np.log(mass)[kind]
    for begin in range(0, len(kind), _STRIDE):
        part = slice(begin, begin + _STRIDE)
        known = (trained[part] * many[part]).astype(np.float32)
        for place, bit, inputs in _inputs(kind[part], trained[part], [at[part] for at in nodes], tree, mass):
            odds = weights[place].astype(np.float32) @ inputs
            bins = _bins(odds)
            bits, chances, spread = sums[:, place]
            better = odds + np.clip((bits - chances) / (spread + 50), -1, 1).astype(np.float32)[bins]
            logs[part] -= np.log1p(np.exp(np.where(bit, -better, better)))
            chance = 1 / (1 + np.exp(-odds))
            spread = known * chance * (1 - chance)
            for total, values in zip(sums[:, place], (known * bit, known * chance, spread)):
                total += np.bincount(bins, values, _BINS)
            # A damped Newton step for each stretch of tokens.
            curve = (inputs * spread) @ inputs.T + np.eye(len(inputs)) * (100 + 0.001 * len(bit))
            weights[place] += 0.2 * np.linalg.solve(curve, inputs @ (known * (bit - chance)))
    return logs
